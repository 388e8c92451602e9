-- The 20 largest pending workbooks, ties by path.
WITH f AS (SELECT path, arg_min(length, modificationTime) AS length, min(modificationTime) AS modificationTime
           FROM landing_files WHERE length > 0 AND NOT (regexp_extract(path, '[^/]*$') LIKE '.%' OR regexp_extract(path, '[^/]*$') LIKE '\_%' ESCAPE '\') AND (suffix(path, '.xlsx') OR suffix(path, '.xlsm') OR suffix(path, '.xls')) GROUP BY path),
p AS (SELECT * FROM f WHERE path NOT IN (SELECT path FROM conversion_ledger))
SELECT (row_number() OVER (ORDER BY length DESC, path))::INTEGER AS rank, path, length, modificationTime
FROM p ORDER BY length DESC, path LIMIT 20
