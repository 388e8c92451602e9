-- Ledger rows whose id differs from MD5 of the UTC time text, '|' and the path.
WITH e AS (SELECT id, path, modificationTime,
       md5(strftime(timezone('UTC', modificationTime), '%Y-%m-%d %H:%M:%S')
           || CASE WHEN microsecond(modificationTime) % 1000000 = 0 THEN ''
                   ELSE '.' || rtrim(lpad((microsecond(modificationTime) % 1000000)::VARCHAR, 6, '0'), '0') END
           || '|' || path) AS expected_id
    FROM conversion_ledger)
SELECT DISTINCT id, path, modificationTime, expected_id FROM e WHERE id <> expected_id
