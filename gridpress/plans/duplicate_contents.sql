-- Byte-identical listed files delivered under two or more distinct paths.
WITH f AS (SELECT DISTINCT md5(content) AS content_md5, length, path FROM landing_files
           WHERE length > 0 AND NOT (regexp_extract(path, '[^/]*$') LIKE '.%' OR regexp_extract(path, '[^/]*$') LIKE '\_%' ESCAPE '\'))
SELECT content_md5, min(length) AS length, count(DISTINCT path)::BIGINT AS n_paths, list_sort(list(DISTINCT path)) AS paths
FROM f GROUP BY content_md5 HAVING count(DISTINCT path) >= 2
