-- Paths delivered with two or more distinct modification times.
SELECT path, count(DISTINCT modificationTime)::BIGINT AS versions, min(modificationTime) AS first_time,
       max(modificationTime) AS last_time, arg_max(length, modificationTime) AS last_length
FROM landing_files GROUP BY path HAVING count(DISTINCT modificationTime) >= 2
