SELECT campaign_id, renter_id
FROM {{ledger_entries}}
WHERE campaign_id = 'reactivation_sms' AND run_date = DATE '2024-04-25'
