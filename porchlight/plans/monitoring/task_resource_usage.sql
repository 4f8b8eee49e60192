SELECT campaign_id, run_date, dag_run_id, task_id, try_number, host, count(*) AS samples,
       avg(value) FILTER (metric = 'system.cpu.user') AS mean_cpu,
       max(value) FILTER (metric = 'system.mem.used') AS peak_memory,
       max(value) FILTER (metric = 'system.io.await') AS peak_io_wait
FROM task_runs JOIN (SELECT DISTINCT * FROM worker_metrics) USING (host)
WHERE isfinite(value) AND metric IN ('system.cpu.user', 'system.mem.used', 'system.io.await')
  AND started_at <= sampled_at AND sampled_at < ended_at
GROUP BY ALL
