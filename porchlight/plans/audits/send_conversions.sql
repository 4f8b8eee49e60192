WITH conversions AS (
    SELECT row_number() OVER () AS conversion, renter_id, event_timestamp
    FROM renter_activity WHERE event_type IN ('application_complete', 'lease_signed')
),
credited AS (
    SELECT DISTINCT ON (conversion) conversion, campaign_id, run_date, renter_id
    FROM conversions JOIN sent_ledger USING (renter_id)
    WHERE event_timestamp >= run_date + INTERVAL 5 HOUR AND event_timestamp < run_date + INTERVAL '7 days 5 hours'
    ORDER BY conversion, run_date DESC, campaign_id
)
SELECT campaign_id, run_date, recipients, count(conversion) AS conversions, count(DISTINCT renter_id) AS converters,
       converters / recipients AS conversion_rate
FROM (SELECT campaign_id, run_date, count(*) AS recipients FROM sent_ledger GROUP BY ALL)
LEFT JOIN credited USING (campaign_id, run_date)
GROUP BY campaign_id, run_date, recipients
