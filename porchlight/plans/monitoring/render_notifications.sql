SELECT campaign_id, run_date, dag_run_id,
       CASE WHEN audience_count = 0 THEN 'empty' WHEN status = 'success' THEN 'completed'
            WHEN status = 'failed' AND baseline > 0 AND audience_count > 2 * baseline THEN 'anomaly' END AS kind,
       CASE kind
           WHEN 'empty' THEN
               format(':information_source: `{}` skipped for {}: no eligible audience.', campaign_id, run_date)
           WHEN 'completed' THEN
               format(E':white_check_mark: `{}` completed for {}\nAudience: {} | Sent: {} | Failed: {} | Skipped: {}',
                      campaign_id, run_date, audience_count, total_sent, total_failed, total_skipped)
           ELSE format(':x: `{}` validation failed: audience {} exceeds 2× historical avg ({}) for {}',
                       campaign_id, audience_count, round_even(baseline, 0)::BIGINT, run_date)
       END AS message
FROM {{reports_with_baseline}}
WHERE kind IS NOT NULL
