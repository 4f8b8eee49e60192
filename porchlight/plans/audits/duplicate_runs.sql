SELECT campaign_id, run_date, count(*) AS success_rows, count(DISTINCT dag_run_id) AS run_ids,
       count(DISTINCT dag_run_id) FILTER (total_sent > 0) AS sending_runs
FROM campaign_runs
WHERE status = 'success'
GROUP BY ALL
HAVING count(*) > 1
