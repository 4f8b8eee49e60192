SELECT campaign_id, count(recent) AS history_rows, coalesce(avg(recent), 0) AS historical_avg,
       CASE WHEN avg(recent) > 0 THEN (2 * sum(recent) // count(recent))::BIGINT END AS max_audience
FROM (
    SELECT campaign_id, CASE WHEN status = 'success' AND run_date >= DATE '2024-04-11' THEN audience_count END AS recent
    FROM campaign_runs
)
GROUP BY campaign_id
