-- Pending workbooks, their bytes and the oldest per landing site.
WITH f AS (SELECT path, arg_min(length, modificationTime) AS length, min(modificationTime) AS modificationTime
           FROM landing_files WHERE length > 0 AND NOT (regexp_extract(path, '[^/]*$') LIKE '.%' OR regexp_extract(path, '[^/]*$') LIKE '\_%' ESCAPE '\') AND (suffix(path, '.xlsx') OR suffix(path, '.xlsm') OR suffix(path, '.xls')) GROUP BY path),
p AS (SELECT * FROM f WHERE path NOT IN (SELECT path FROM conversion_ledger))
SELECT split_part(path, '/', 3) AS site, count(*)::BIGINT AS files, sum(length)::BIGINT AS bytes,
       min(modificationTime) AS oldest
FROM p GROUP BY 1
