WITH calls AS (
    SELECT campaign_id, date_trunc('minute', attempted_at) AS minute,
           status_code IS NULL OR status_code BETWEEN 500 AND 599 AS failed
    FROM {{logged_calls}}
),
bad AS (
    SELECT minute, minute - row_number() OVER (ORDER BY minute) * INTERVAL 1 MINUTE AS outage
    FROM calls GROUP BY minute HAVING count(*) FILTER (failed) >= greatest(3, count(*) / 2)
)
SELECT min(minute) AS started_at, max(minute) + INTERVAL 1 MINUTE AS ended_at, count(*) AS calls,
       count(*) FILTER (failed) AS failed_calls, count(DISTINCT campaign_id) FILTER (failed) AS campaigns
FROM calls JOIN bad USING (minute)
GROUP BY outage
