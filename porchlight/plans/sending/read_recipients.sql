SELECT 'reactivation_sms' AS campaign_id, renter_id, phone FROM {{build_audience}}
