-- Converted reports whose source path was delivered again later.
WITH c AS (SELECT path, modificationTime, dest_path FROM conversion_ledger WHERE dest_path IS NOT NULL),
m AS (SELECT path, max(modificationTime) AS converted_time FROM c GROUP BY path),
d AS (SELECT m.path, m.converted_time, min(c.dest_path) AS dest_path FROM m
      JOIN c ON c.path = m.path AND c.modificationTime = m.converted_time GROUP BY m.path, m.converted_time),
l AS (SELECT path, max(modificationTime) AS newest_time FROM landing_files GROUP BY path)
SELECT d.path, d.converted_time, l.newest_time, d.dest_path FROM d JOIN l USING (path)
WHERE l.newest_time > d.converted_time
