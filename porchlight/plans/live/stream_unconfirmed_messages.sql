SELECT message_id, first(campaign_id ORDER BY occurred_at, campaign_id) FILTER (status = 'accepted') AS campaign_id,
       min(occurred_at) FILTER (status = 'accepted') AS accepted_at,
       min(occurred_at) FILTER (status IN ('delivered', 'bounced', 'failed')) AS settled_at
FROM provider_deliveries
GROUP BY message_id
HAVING accepted_at + INTERVAL 1 HOUR < (SELECT max(occurred_at) FROM provider_deliveries)
   AND (settled_at <= accepted_at + INTERVAL 1 HOUR) IS NOT TRUE
