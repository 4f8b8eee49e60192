WITH listed AS (
    SELECT campaign_id, run_date, unnest(renter_ids) AS renter_id
    FROM {{logged_calls}}
    WHERE is_last AND NOT accepted AND (NOT retryable OR attempt >= 4)
),
dropped AS (SELECT DISTINCT * FROM listed WHERE renter_id IS NOT NULL),
latest AS (
    SELECT campaign_id, renter_id, max(run_date) AS latest_date
    FROM (FROM dropped UNION ALL BY NAME FROM sent_ledger) GROUP BY ALL
),
usable AS (
    SELECT DISTINCT ON (renter_id) renter_id, phone
    FROM {{reachable_profiles}}
    WHERE has_phone AND sms_consent AND (dnd_until IS NULL OR dnd_until < '2024-04-25')
    ORDER BY renter_id, last_login DESC NULLS LAST, phone
),
decided AS (
    SELECT campaign_id, run_date, renter_id, phone,
           CASE WHEN was_sent THEN 'already_sent'
                WHEN renter_id IN (SELECT renter_id FROM suppression_list) THEN 'suppressed'
                WHEN latest_date > run_date THEN 'superseded' WHEN phone IS NULL THEN 'unreachable'
                ELSE 'sent' END AS outcome
    FROM dropped JOIN latest USING (campaign_id, renter_id) LEFT JOIN usable USING (renter_id)
    LEFT JOIN (SELECT *, true AS was_sent FROM {{ledger_entries}}) USING (campaign_id, run_date, renter_id)
)
SELECT campaign_id, run_date, renter_id, outcome, if(outcome = 'sent', phone, NULL) AS phone,
       (outcome = 'sent')::INTEGER AS messages
FROM decided
