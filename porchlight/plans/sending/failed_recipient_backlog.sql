WITH listed AS (
    SELECT *, unnest(renter_ids) AS renter_id
    FROM {{logged_calls}}
    WHERE is_last AND NOT accepted AND (NOT retryable OR attempt >= 4)
)
SELECT campaign_id, run_date, renter_id, count(DISTINCT batch_id) AS failed_batches, max(attempted_at) AS last_failed_at
FROM listed
ANTI JOIN sent_ledger USING (campaign_id, run_date, renter_id)
ANTI JOIN suppression_list USING (renter_id)
WHERE renter_id IS NOT NULL
GROUP BY ALL
