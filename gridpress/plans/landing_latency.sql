-- Waits between delivery and first ledger row per site; percentiles are the smallest wait enough files do not exceed.
WITH f AS (SELECT path, modificationTime, min(appended_at) AS recorded FROM ledger_appends GROUP BY ALL),
w AS (SELECT string_split(path, '/')[3] AS site,
             (floor((epoch_us(recorded) - epoch_us(modificationTime)) / 1000000.0))::BIGINT AS s FROM f)
SELECT site, count(*)::BIGINT AS files,
       quantile_disc(s, 0.5)::BIGINT AS median_seconds, quantile_disc(s, 0.95)::BIGINT AS p95_seconds,
       max(s)::BIGINT AS max_seconds
FROM w GROUP BY 1
