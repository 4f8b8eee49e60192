SELECT campaign_id, run_date, audience_count, coalesce(h.historical_avg, 0) AS historical_avg,
       CASE WHEN audience_count = 0 THEN 'skip' WHEN audience_count > max_audience THEN 'fail' ELSE 'pass' END
           AS decision
FROM {{audience_count}} LEFT JOIN {{historical_average}} AS h USING (campaign_id)
