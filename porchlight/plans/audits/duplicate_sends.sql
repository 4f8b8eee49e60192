SELECT campaign_id, run_date, renter_id, count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) FILTER (status = 'delivered') AS delivered_messages,
       min(sent_at) AS first_at, max(sent_at) AS last_at
FROM (
    SELECT *, min(occurred_at) OVER (PARTITION BY campaign_id, run_date, renter_id, message_id) AS sent_at
    FROM provider_deliveries WHERE run_date IS NOT NULL AND renter_id IS NOT NULL
)
GROUP BY ALL
HAVING messages > 1
