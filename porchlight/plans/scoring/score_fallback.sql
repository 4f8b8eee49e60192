WITH campaign_days AS (SELECT *, unnest((SELECT list(day) FROM {{scored_calendar}})) AS run_date FROM campaign_config),
checks AS (SELECT *, unnest([0, 1, 2, 3, 4]) AS retry FROM campaign_days),
successes AS (
    SELECT campaign_id, run_date, min(retry) AS first_success
    FROM checks SEMI JOIN renter_send_scores AS s
      ON s.model_version = checks.model_version AND scored_at::DATE = run_date
     AND scored_at <= run_date + INTERVAL 5 HOUR + retry * INTERVAL 15 MINUTE
    GROUP BY ALL
)
SELECT campaign_id, run_date, coalesce(first_success, 4) AS retries,
       CASE WHEN first_success IS NOT NULL THEN 'use_scores'
            WHEN timeout_action IN ('send_unfiltered', 'fail') THEN timeout_action ELSE 'skip' END AS decision,
       first_success IS NOT NULL AS ml_filtered,
       run_date + INTERVAL 5 HOUR + retries * INTERVAL 15 MINUTE AS decided_at
FROM campaign_days LEFT JOIN successes USING (campaign_id, run_date)
