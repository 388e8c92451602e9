-- Pending workbooks whose first version is older than the ledger's newest file.
WITH f AS (SELECT path, min(modificationTime) AS modificationTime FROM landing_files WHERE length > 0 AND NOT (regexp_extract(path, '[^/]*$') LIKE '.%' OR regexp_extract(path, '[^/]*$') LIKE '\_%' ESCAPE '\') AND (suffix(path, '.xlsx') OR suffix(path, '.xlsm') OR suffix(path, '.xls')) GROUP BY path),
p AS (SELECT * FROM f WHERE path NOT IN (SELECT path FROM conversion_ledger)),
m AS (SELECT max(modificationTime) AS newest FROM conversion_ledger)
SELECT path, modificationTime, ((epoch_us(newest) - epoch_us(modificationTime)) // 1000000)::BIGINT AS behind_seconds
FROM p, m WHERE modificationTime < newest
