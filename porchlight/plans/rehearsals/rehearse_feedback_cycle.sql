WITH opted_out AS (
    SELECT renter_id FROM provider_deliveries
    WHERE status IN ('bounced', 'unsubscribed', 'complained') AND renter_id IS NOT NULL
),
accepted AS (
    SELECT renter_id FROM provider_deliveries
    WHERE status = 'accepted' AND campaign_id = 'reactivation_sms' AND run_date = DATE '2024-04-25'
),
members AS (SELECT *, renter_id NOT IN (FROM opted_out) AS in_snapshot FROM {{audience_with_history}}),
gate AS (SELECT max_audience FROM {{historical_average}} WHERE campaign_id = 'reactivation_sms'),
decided AS (
    SELECT *, CASE WHEN NOT in_snapshot THEN 'suppressed'
                   WHEN count_if(in_snapshot) OVER () > (FROM gate) THEN 'blocked'
                   WHEN sent_before THEN 'skipped' WHEN renter_id IN (FROM accepted) THEN 'recovered'
                   ELSE 'sent' END AS outcome
    FROM members
)
SELECT renter_id, outcome, in_snapshot, (outcome = 'sent')::INTEGER AS messages FROM decided
