-- Converted and failed ids and their bytes per landing site folder.
WITH i AS (SELECT id, bool_or(dest_path IS NOT NULL) AS converted, min(path) AS path, max(length) AS bytes
           FROM conversion_ledger GROUP BY id)
SELECT split_part(path, '/', 3) AS site, count(*) FILTER (WHERE converted)::BIGINT AS converted,
       count(*) FILTER (WHERE NOT converted)::BIGINT AS failed, sum(bytes)::BIGINT AS bytes
FROM i GROUP BY 1
