-- Paths the conversion never records, judged on their first version.
WITH f AS (SELECT path, arg_min(length, modificationTime) AS length, regexp_extract(path, '[^/]*$') AS name
           FROM landing_files GROUP BY path),
r AS (SELECT path, CASE WHEN length = 0 THEN 'empty_file'
                        WHEN name LIKE '.%' OR name LIKE '\_%' ESCAPE '\' THEN 'hidden_name'
                        WHEN NOT (suffix(path, '.xlsx') OR suffix(path, '.xlsm') OR suffix(path, '.xls')) THEN 'not_a_workbook'
                   END AS reason FROM f)
SELECT path, reason FROM r WHERE reason IS NOT NULL
