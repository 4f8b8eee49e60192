WITH checked AS (
    SELECT campaign_id, run_date, dag_run_id, lane, batch_id,
           count(*) FILTER (NOT accepted) OVER (in_lane ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS failures,
           count(*) FILTER (accepted) OVER (in_lane ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS successes,
           [if(count(*) FILTER (NOT accepted) OVER (in_lane ROWS 2 PRECEDING) = 3, '3_of_3', NULL),
            if(count(*) FILTER (NOT accepted) OVER (in_lane ROWS 4 PRECEDING) = 5, '5_of_5', NULL),
            if(count(*) FILTER (NOT accepted) OVER (in_lane ROWS 19 PRECEDING) >= 10
               AND row_number() OVER in_lane >= 20, '10_of_20', NULL)] AS rules_met
    FROM {{logged_calls}}
    WHERE is_last AND (NOT retryable OR attempt >= 4)
    WINDOW in_lane AS (PARTITION BY campaign_id, run_date, dag_run_id, lane ORDER BY batch_id)
),
trips AS (
    SELECT DISTINCT ON (campaign_id, run_date, dag_run_id, lane, rule) *
    FROM (SELECT *, unnest(rules_met) AS rule FROM checked)
    WHERE rule IS NOT NULL
    ORDER BY batch_id
)
SELECT run_date, rule, count(*) AS lanes_stopped, count(*) FILTER (successes > 0) AS lanes_recovered,
       sum(failures)::BIGINT AS failures_avoided, sum(successes)::BIGINT AS successes_lost
FROM trips
GROUP BY ALL
