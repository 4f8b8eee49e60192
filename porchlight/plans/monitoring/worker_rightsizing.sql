WITH samples AS (SELECT DISTINCT * FROM worker_metrics WHERE isfinite(value)),
pairs AS (
    SELECT host, usage.sampled_at, usage.value AS used, request.value AS requested,
           100 * count(*) OVER (PARTITION BY host ORDER BY usage.value) >= 95 * count(*) OVER (PARTITION BY host)
               AS in_top
    FROM (FROM samples WHERE metric = 'system.mem.used') AS usage
    ASOF JOIN (FROM samples WHERE metric = 'kubernetes.memory.requests' AND value > 0) AS request
    USING (host, sampled_at)
)
SELECT host, count(*) AS samples, avg(used / requested) AS mean_utilisation, max(used / requested) AS peak_utilisation,
       count(*) FILTER (used > requested) AS over_request, arg_max(requested, sampled_at) AS last_request,
       min(used) FILTER (in_top) AS used_p95
FROM pairs
GROUP BY host
