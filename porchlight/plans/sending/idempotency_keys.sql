SELECT renter_id, phone, sha256('reactivation_sms' || renter_id) AS campaign_key,
       sha256('reactivation_sms' || chr(31) || renter_id || chr(31) || '2024-04-25') AS daily_key
FROM {{build_audience}}
