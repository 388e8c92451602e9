-- Ledger paths that no landing file has any more.
SELECT path, count(DISTINCT id)::BIGINT AS ids, bool_or(dest_path IS NOT NULL) AS converted
FROM conversion_ledger WHERE path NOT IN (SELECT path FROM landing_files)
GROUP BY path
