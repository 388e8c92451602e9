-- Files, rows, bytes and newest time per outcome, an id being converted when any row has a destination.
WITH i AS (SELECT id, bool_or(dest_path IS NOT NULL) AS converted, count(*) AS n_rows,
                  max(length) AS bytes, max(modificationTime) AS latest FROM conversion_ledger GROUP BY id)
SELECT CASE WHEN converted THEN 'converted' ELSE 'failed' END AS status, count(*)::BIGINT AS files,
       sum(n_rows)::BIGINT AS "rows", sum(bytes)::BIGINT AS bytes, max(latest) AS latest
FROM i GROUP BY 1
