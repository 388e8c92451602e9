-- File versions that never converted, with the reason word of their smallest error.
WITH i AS (SELECT id, bool_or(dest_path IS NOT NULL) AS converted, min(path) AS path,
                  min(modificationTime) AS modificationTime, min(error) AS error FROM conversion_ledger GROUP BY id)
SELECT id, path, modificationTime,
       coalesce(regexp_replace(split_part(error, ':', 1), '^\s+|\s+$', '', 'g'), 'unknown') AS reason, error
FROM i WHERE NOT converted
