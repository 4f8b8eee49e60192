SELECT *, false AS added FROM {{ledger_entries}}
UNION ALL
SELECT *, true FROM (
    SELECT campaign_id, run_date, renter_id FROM provider_deliveries
    WHERE status = 'accepted' AND run_date IS NOT NULL AND renter_id IS NOT NULL
    EXCEPT FROM {{ledger_entries}}
)
