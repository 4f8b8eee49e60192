WITH samples AS (
    SELECT *, date_trunc('minute', sampled_at) - unnest(range(5)) * INTERVAL 1 MINUTE AS window_start,
           CASE metric WHEN 'system.cpu.user' THEN value > 85 WHEN 'system.mem.pct_usable' THEN value < 15
                       WHEN 'system.disk.in_use' THEN value > 80 WHEN 'system.io.await' THEN value > 200 END AS breach
    FROM (SELECT DISTINCT * FROM worker_metrics WHERE worker_pool = 'campaign' AND isfinite(value))
)
SELECT host, metric, window_start, if(metric IN ('system.cpu.user', 'system.io.await'), 'P3', 'P2') AS severity,
       count(*) AS samples, if(metric = 'system.mem.pct_usable', min(value), max(value)) AS worst_value
FROM samples
GROUP BY host, metric, window_start
HAVING bool_and(breach) AND count(DISTINCT date_trunc('minute', sampled_at)) = 5
