WITH calendar AS (
    SELECT campaign_id, unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM task_runs GROUP BY campaign_id
),
days AS (
    SELECT campaign_id, run_date, run_date + INTERVAL 8 HOUR AS due_at, count(task_id) AS tries,
           min(ended_at) FILTER ((task_id, status) IN (('report', 'success'), ('validate', 'skipped'))) AS finished_at
    FROM calendar LEFT JOIN task_runs USING (campaign_id, run_date)
    GROUP BY ALL
)
SELECT campaign_id, run_date,
       CASE WHEN tries = 0 THEN 'no_run' WHEN finished_at IS NULL THEN 'unfinished' ELSE 'late' END AS reason,
       finished_at, date_sub('minute', due_at, finished_at) AS minutes_late
FROM days
WHERE (finished_at <= due_at) IS NOT TRUE
