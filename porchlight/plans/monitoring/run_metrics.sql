WITH reported AS (
    SELECT campaign_id, run_date, dag_run_id,
           max(audience_count)::DOUBLE AS audience_size, max(total_sent)::DOUBLE AS sent,
           max(total_failed)::DOUBLE AS failed, max(total_skipped)::DOUBLE AS skipped,
           max(elapsed_seconds) AS elapsed_seconds,
           sent / nullif(audience_size, 0) AS completion_of_audience,
           sent / nullif(sent + failed, 0) AS completion_of_tried
    FROM campaign_runs
    GROUP BY campaign_id, run_date, dag_run_id
)
FROM (UNPIVOT reported ON COLUMNS(* EXCLUDE (campaign_id, run_date, dag_run_id)) INTO NAME metric VALUE value)
UNION ALL
SELECT campaign_id, run_date, dag_run_id, 'task_seconds:' || task_id,
       sum(date_diff('microsecond', started_at, ended_at)) / 1e6
FROM task_runs WHERE started_at IS NOT NULL AND ended_at IS NOT NULL GROUP BY ALL
UNION ALL
SELECT campaign_id, run_date, dag_run_id, 'run_seconds', seconds FROM {{run_spans}}
UNION ALL
SELECT campaign_id, run_date, dag_run_id, 'breaker_trips', count(*) FILTER (rule = 'consecutive')
FROM {{logged_totals}} LEFT JOIN {{breaker_trips}} USING (campaign_id, run_date, dag_run_id) GROUP BY ALL
