SELECT campaign_id || '_' || run_date || '.json' AS file_name, campaign_id,
       count(*) AS renter_count, list(renter_id ORDER BY renter_id) AS renter_ids
FROM {{ledger_entries}}
GROUP BY campaign_id, run_date
