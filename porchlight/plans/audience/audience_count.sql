SELECT 'reactivation_sms' AS campaign_id, DATE '2024-04-25' AS run_date,
       count(*) AS audience_count, coalesce(sum(search_count), 0)::BIGINT AS search_total
FROM {{build_audience}}
