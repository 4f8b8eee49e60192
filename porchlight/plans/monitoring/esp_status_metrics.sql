WITH calls AS {{logged_calls}}
SELECT c.campaign_id, c.run_date, c.dag_run_id, count(*) AS calls, count(DISTINCT c.batch_id) AS batches,
       count(*) FILTER (c.accepted) AS status_2xx,
       count(*) FILTER (c.status_code = 429) AS status_429,
       count(*) FILTER (c.status_code BETWEEN 500 AND 599) AS status_5xx,
       count(*) FILTER (c.status_code IS NULL) AS no_reply,
       count(*) FILTER (NOT c.accepted AND NOT c.retryable) AS status_other,
       count(*) FILTER (c.attempt > 0) AS retries,
       count(*) FILTER (before.status_code = 429) AS retries_429,
       count(*) FILTER (before.status_code BETWEEN 500 AND 599) AS retries_5xx,
       count(before.batch_id) FILTER (before.status_code IS NULL) AS retries_timeout
FROM calls AS c
LEFT JOIN calls AS before ON before.batch_id = c.batch_id AND before.attempt = c.attempt - 1 AND before.attempt >= 0
GROUP BY ALL
