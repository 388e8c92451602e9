-- Reports whose direct successor under the same name comes from another path.
WITH reports AS (
    SELECT DISTINCT dest_path, path, modificationTime FROM conversion_ledger WHERE dest_path IS NOT NULL
), next AS (
    SELECT *, lead(path) OVER w AS overwritten_by, lead(modificationTime) OVER w AS overwritten_time
    FROM reports WINDOW w AS (PARTITION BY dest_path ORDER BY modificationTime, path)
)
SELECT * FROM next WHERE overwritten_by <> path
