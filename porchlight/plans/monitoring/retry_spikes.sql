WITH days AS (SELECT campaign_id, run_date, count(*) FILTER (attempt > 0) AS retries FROM {{logged_calls}} GROUP BY ALL)
SELECT d.campaign_id, d.run_date, d.retries, avg(earlier.retries) AS baseline,
       (baseline > 0 AND 2 * d.retries * count(earlier.retries) > 3 * sum(earlier.retries)) IS TRUE AS spike,
       CASE WHEN spike THEN 'P3' END AS severity
FROM days AS d
LEFT JOIN days AS earlier ON earlier.campaign_id = d.campaign_id AND d.run_date - earlier.run_date BETWEEN 1 AND 14
GROUP BY d.campaign_id, d.run_date, d.retries
