WITH buckets AS (
    SELECT run_date, status_code,
           list_max([bound FOR bound IN [0, 50, 100, 250, 500, 1000, 2500, 5000, 10000] IF bound <= latency_ms])
               AS bucket_from_ms,
           count(*) AS calls, avg(latency_ms) AS mean_ms
    FROM {{logged_calls}}
    WHERE isfinite(latency_ms) AND latency_ms >= 0
    GROUP BY ALL
)
SELECT *, sum(calls) OVER (same_status ORDER BY bucket_from_ms) / sum(calls) OVER same_status AS cumulative_share
FROM buckets
WINDOW same_status AS (PARTITION BY run_date, status_code)
