SELECT campaign_id, run_date, dag_run_id, logged.total_sent AS logged_sent, logged.total_failed AS logged_failed,
       max(r.total_sent) AS reported_sent, max(r.total_failed) AS reported_failed,
       if(count(r.status) = 0, 'no_report', 'differs') AS problem
FROM {{logged_totals}} AS logged LEFT JOIN campaign_runs AS r USING (campaign_id, run_date, dag_run_id)
GROUP BY ALL
HAVING (logged_sent, logged_failed) IS DISTINCT FROM (reported_sent, reported_failed)
