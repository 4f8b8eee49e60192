SELECT message_id, min(campaign_id) AS campaign_id, min(renter_id) AS renter_id,
       first(status ORDER BY occurred_at DESC,
             list_position(['complained', 'unsubscribed', 'delivered', 'bounced', 'failed', 'accepted'], status),
             status) AS status,
       min(occurred_at) AS first_at, max(occurred_at) AS updated_at,
       count(DISTINCT (status, occurred_at)) AS callbacks
FROM provider_deliveries
GROUP BY message_id
