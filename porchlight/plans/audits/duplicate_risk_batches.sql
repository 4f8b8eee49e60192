SELECT batch_id, campaign_id, run_date, batch_size,
       count(*) FILTER (status_code IS NULL AND NOT is_last) OVER (PARTITION BY batch_id) AS repeated_unanswered,
       accepted AND error IS NOT NULL AS unrecorded,
       batch_size * repeated_unanswered + if(unrecorded, batch_size, 0) AS messages_at_risk
FROM {{logged_calls}}
QUALIFY is_last AND (repeated_unanswered > 0 OR unrecorded)
