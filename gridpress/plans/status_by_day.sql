-- Converted and failed ids per UTC modification date.
WITH i AS (SELECT id, bool_or(dest_path IS NOT NULL) AS converted, min(modificationTime) AS t
           FROM conversion_ledger GROUP BY id)
SELECT CAST(timezone('UTC', t) AS DATE) AS day, count(*) FILTER (WHERE converted)::BIGINT AS converted,
       count(*) FILTER (WHERE NOT converted)::BIGINT AS failed
FROM i GROUP BY 1
