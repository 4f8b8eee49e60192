-- Further reports of the same size only move the average towards it, so all three gates decide like the first.
WITH runs AS (
    SELECT *, unnest([1, 2, 3]) AS run, (decision = 'pass')::INT AS passed,
           (SELECT count(*) FROM {{audience_with_history}} WHERE NOT sent_before) AS pending
    FROM {{validate_audience}}
)
SELECT 'run-' || run AS dag_run_id, audience_count,
       passed * if(run = 2, pending, 0) AS total_sent,
       passed * if(run = 1, pending, 0) AS total_failed,
       passed * (audience_count - if(run = 3, 0, pending)) AS total_skipped,
       CASE decision WHEN 'pass' THEN 'success' WHEN 'skip' THEN 'skipped' ELSE 'failed' END AS status,
       (SELECT count(*) FROM {{load_sent_ledger}}) + passed * if(run = 1, 0, pending) AS ledger_rows
FROM runs
