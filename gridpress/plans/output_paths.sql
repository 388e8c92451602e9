-- Local path and report destination of every distinct path.
WITH p AS (SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS name FROM landing_files)
SELECT path,
       CASE WHEN starts_with(path, 'file:') THEN substr(path, 6) ELSE path END AS local_path,
       '/out/reports/' || regexp_replace(name, '^(.+)\.[^.]*$', '\1', 's') || '.pdf' AS dest_path
FROM p
