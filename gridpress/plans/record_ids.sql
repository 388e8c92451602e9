-- The ledger id of every distinct delivered version.
WITH v AS (SELECT DISTINCT path, modificationTime FROM landing_files)
SELECT path, modificationTime,
       md5(strftime(timezone('UTC', modificationTime), '%Y-%m-%d %H:%M:%S')
           || CASE WHEN microsecond(modificationTime) % 1000000 = 0 THEN ''
                   ELSE '.' || rtrim(lpad((microsecond(modificationTime) % 1000000)::VARCHAR, 6, '0'), '0') END
           || '|' || path) AS id
FROM v
