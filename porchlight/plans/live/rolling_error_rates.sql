WITH ruled AS (
    SELECT campaign_id, attempted_at, unnest(['5xx', '429']) AS rule, unnest([10, 5]) AS minutes,
           unnest([status_code BETWEEN 500 AND 599, status_code = 429]) AS hit
    FROM {{logged_calls}} WHERE status_code IS NOT NULL
)
SELECT campaign_id, rule, window_start, count(*) AS responses, count(*) FILTER (hit) AS hits, hits / responses AS rate,
       CASE WHEN rule = '5xx' AND 100 * hits > 5 * responses THEN 'P1'
            WHEN rule = '429' AND 100 * hits > 15 * responses THEN 'P2' END AS severity
FROM (
    SELECT *, date_trunc('minute', attempted_at) - unnest(range(minutes)) * INTERVAL 1 MINUTE AS window_start FROM ruled
)
GROUP BY campaign_id, rule, window_start
