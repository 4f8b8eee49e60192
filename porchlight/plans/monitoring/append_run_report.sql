SELECT DISTINCT ON (campaign_id, run_date, dag_run_id) campaign_id, run_date, dag_run_id,
       total_sent + total_failed AS audience_count, total_sent, total_failed, 0::BIGINT AS total_skipped,
       coalesce(date_diff('microsecond', started_at, ended_at) / 1e6, 0) AS elapsed_seconds, 'success' AS status
FROM {{logged_totals}} AS logged JOIN task_runs USING (campaign_id, run_date, dag_run_id)
WHERE task_id = 'send' AND task_runs.status = 'success' AND NOT EXISTS (
    FROM campaign_runs AS r
    WHERE r.campaign_id = logged.campaign_id AND r.run_date = logged.run_date
      AND r.dag_run_id IN (logged.dag_run_id, '')
)
ORDER BY campaign_id, run_date, dag_run_id, try_number DESC
