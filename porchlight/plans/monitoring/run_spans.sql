-- Each run's seconds from its earliest start to its latest end.
SELECT campaign_id, run_date, dag_run_id, date_diff('microsecond', min(started_at), max(ended_at)) / 1e6 AS seconds
FROM task_runs
WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
GROUP BY ALL
