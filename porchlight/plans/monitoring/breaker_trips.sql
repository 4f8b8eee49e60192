WITH judged AS (
    SELECT campaign_id, run_date, dag_run_id, lane, batch_id,
           count(*) FILTER (NOT accepted) OVER (in_order ROWS 2 PRECEDING) = 3 AS third_in_a_row,
           row_number() OVER in_order >= 20 AND count(*) FILTER (NOT accepted) OVER (in_order ROWS 19 PRECEDING) >= 10
               AS half_failed,
           count(*) OVER (in_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS batches_after,
           count(*) FILTER (accepted) OVER (in_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
               AS successes_after
    FROM {{logged_calls}}
    WHERE is_last AND (NOT retryable OR attempt >= 4)
    WINDOW in_order AS (PARTITION BY campaign_id, run_date, dag_run_id, lane ORDER BY batch_id)
)
SELECT DISTINCT ON (campaign_id, run_date, dag_run_id, lane, rule)
       campaign_id, run_date, dag_run_id, lane, rule, batch_id, batches_after, successes_after
FROM (SELECT *, unnest(['consecutive', 'rate']) AS rule, unnest([third_in_a_row, half_failed]) AS trips FROM judged)
WHERE trips
ORDER BY campaign_id, run_date, dag_run_id, lane, rule, batch_id
