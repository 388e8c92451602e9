-- Delivered rows, bytes and newest time per landing site folder.
SELECT split_part(path, '/', 3) AS site, count(*)::BIGINT AS files, sum(length)::BIGINT AS bytes,
       max(modificationTime) AS newest
FROM landing_files GROUP BY 1
