SELECT campaign_id, run_date, dag_run_id,
       sum(if(outcome = 'sent', batch_size, 0))::BIGINT AS total_sent,
       sum(if(outcome = 'sent', 0, batch_size))::BIGINT AS total_failed
FROM {{batch_outcomes}}
GROUP BY ALL
