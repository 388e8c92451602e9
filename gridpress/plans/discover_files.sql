-- Listed files (non-empty, name not hidden), each path at its first version.
SELECT path, min(modificationTime) AS modificationTime, arg_min(length, modificationTime) AS length
FROM landing_files
WHERE length > 0 AND NOT (regexp_extract(path, '[^/]*$') LIKE '.%' OR regexp_extract(path, '[^/]*$') LIKE '\_%' ESCAPE '\')
GROUP BY path
