SELECT batch_id, campaign_id, run_date, dag_run_id, lane, batch_size,
       CASE WHEN accepted THEN if(error IS NULL, 'sent', 'persist_failed')
            WHEN retryable THEN if(attempt >= 4, 'exhausted', 'unfinished') ELSE 'rejected' END AS outcome,
       count(*) OVER batch AS logged_calls,
       min(attempted_at) OVER batch AS first_at, max(attempted_at) OVER batch AS last_at
FROM {{logged_calls}}
WINDOW batch AS (PARTITION BY batch_id)
QUALIFY is_last
