-- Report names claimed by two or more distinct source paths.
WITH p AS (SELECT DISTINCT dest_path, path FROM conversion_ledger WHERE dest_path IS NOT NULL)
SELECT dest_path, count(*)::BIGINT AS n_paths, list_sort(list(path)) AS paths
FROM p GROUP BY dest_path HAVING count(*) >= 2
