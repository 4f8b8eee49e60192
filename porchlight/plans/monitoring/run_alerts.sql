SELECT campaign_id, run_date, dag_run_id, 'low_completion' AS alert, 'P2' AS severity, 'chat' AS route,
       min(total_sent / audience_count) AS value
FROM campaign_runs WHERE audience_count > 0 AND total_sent / audience_count < 0.9 GROUP BY ALL
UNION
SELECT campaign_id, run_date, dag_run_id, 'sla_breach', 'P1', 'page', seconds FROM {{run_spans}} WHERE seconds > 10800
UNION
SELECT campaign_id, run_date, dag_run_id, 'run_failed', 'P1', 'page', 1 FROM campaign_runs WHERE status = 'failed'
UNION
SELECT campaign_id, run_date, dag_run_id, 'run_failed', 'P1', 'page', 1 FROM task_runs WHERE status = 'failed'
