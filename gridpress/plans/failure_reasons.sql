-- Failed ids and their bytes per failure reason.
WITH i AS (SELECT id, bool_or(dest_path IS NOT NULL) AS converted, max(length) AS bytes, min(error) AS error
           FROM conversion_ledger GROUP BY id)
SELECT coalesce(regexp_replace(split_part(error, ':', 1), '^\s+|\s+$', '', 'g'), 'unknown') AS reason,
       count(*)::BIGINT AS files, sum(bytes)::BIGINT AS bytes
FROM i WHERE NOT converted GROUP BY 1
