-- Ledger rows and bytes per outcome, every row counting.
SELECT CASE WHEN dest_path IS NOT NULL THEN 'converted' ELSE 'failed' END AS status,
       count(*)::BIGINT AS "rows", sum(length)::BIGINT AS bytes
FROM conversion_ledger GROUP BY 1
