-- Seen workbook versions without a ledger row by id, flagging paths the ledger already knows.
WITH v AS (SELECT DISTINCT path, modificationTime, length FROM landing_files WHERE length > 0 AND NOT (regexp_extract(path, '[^/]*$') LIKE '.%' OR regexp_extract(path, '[^/]*$') LIKE '\_%' ESCAPE '\') AND (suffix(path, '.xlsx') OR suffix(path, '.xlsm') OR suffix(path, '.xls'))),
i AS (SELECT md5(strftime(timezone('UTC', modificationTime), '%Y-%m-%d %H:%M:%S')
           || CASE WHEN microsecond(modificationTime) % 1000000 = 0 THEN ''
                   ELSE '.' || rtrim(lpad((microsecond(modificationTime) % 1000000)::VARCHAR, 6, '0'), '0') END
           || '|' || path) AS id, * FROM v)
SELECT id, path, modificationTime, length, path IN (SELECT path FROM conversion_ledger) AS path_known
FROM i WHERE id NOT IN (SELECT id FROM conversion_ledger)
