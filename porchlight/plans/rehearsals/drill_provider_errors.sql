WITH recipients AS (
    SELECT unnest(['reactivation_sms', 'price_drop_sms', 'saved_search_sms']) AS campaign_id, renter_id,
           unnest(['sent', 'failed', 'failed']) AS result, unnest([4, 5, 1]) AS calls_needed
    FROM {{build_audience}}
)
SELECT campaign_id, renter_id, if(run_date IS NULL, result, 'skipped') AS outcome,
       if(run_date IS NULL, calls_needed, 0) AS calls, outcome <> 'failed' AS in_ledger
FROM recipients LEFT JOIN (FROM {{ledger_entries}} WHERE run_date = DATE '2024-04-25') USING (campaign_id, renter_id)
