SELECT DISTINCT campaign_id, run_date, dag_run_id, audience_count, baseline,
       CASE WHEN baseline > 0 THEN audience_count / baseline END AS ratio,
       CASE WHEN ratio IS NULL THEN 'no_baseline' WHEN ratio > 2 THEN 'high' WHEN ratio < 0.5 THEN 'low'
            ELSE 'normal' END AS flag,
       CASE WHEN flag IN ('high', 'low') THEN 'P2' END AS severity
FROM {{reports_with_baseline}}
