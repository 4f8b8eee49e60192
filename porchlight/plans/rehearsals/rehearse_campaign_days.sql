WITH RECURSIVE audiences AS MATERIALIZED {{backfill_audiences}},
sizes AS (SELECT run_date AS day, count(*) AS size FROM audiences GROUP BY ALL),
runs(run_date, audience_count, historical_avg, status, successes) AS (
    SELECT DATE '2024-04-18', 0::BIGINT, 0::DOUBLE, NULL::VARCHAR, []::BIGINT[]
    UNION ALL
    SELECT run_date + 1, coalesce(size, 0) AS n, coalesce(list_avg(successes), 0) AS mean,
           CASE WHEN n = 0 THEN 'skipped' WHEN mean > 0 AND n > 2 * mean THEN 'failed' ELSE 'success' END AS result,
           if(result = 'success', list_append(successes, n), successes)
    FROM runs LEFT JOIN sizes ON day = run_date + 1
    WHERE run_date < DATE '2024-04-25'
),
first_sends AS (
    SELECT min(run_date) AS run_date, renter_id FROM audiences JOIN runs USING (run_date)
    WHERE status = 'success' GROUP BY renter_id
)
SELECT run_date, audience_count, historical_avg, count(renter_id) AS total_sent,
       if(status = 'success', audience_count - count(renter_id), 0) AS total_skipped, status
FROM runs LEFT JOIN first_sends USING (run_date)
WHERE status IS NOT NULL
GROUP BY run_date, audience_count, historical_avg, status
