WITH batches AS (
    SELECT *, NOT accepted AND (NOT retryable OR attempt >= 4) AS failed,
           bool_or(accepted) OVER (PARTITION BY campaign_id, run_date, dag_run_id, lane ORDER BY batch_id DESC)
               AS accepted_since
    FROM {{logged_calls}} WHERE is_last
)
SELECT campaign_id, run_date, dag_run_id, lane, count(*) FILTER (accepted) AS accepted_batches,
       count(*) FILTER (failed) AS failed_batches, count(*) FILTER (NOT accepted AND NOT failed) AS open_batches,
       count(*) FILTER (failed AND NOT accepted_since) AS failure_streak, failure_streak >= 3 AS breaker_due,
       max(attempted_at) AS last_call_at
FROM batches
GROUP BY campaign_id, run_date, dag_run_id, lane
