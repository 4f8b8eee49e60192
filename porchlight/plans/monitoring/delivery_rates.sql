WITH messages AS (
    SELECT campaign_id, run_date, message_id, list(status) AS statuses,
           CASE WHEN 'delivered' IN statuses THEN 'delivered' WHEN 'bounced' IN statuses THEN 'bounced'
                WHEN 'failed' IN statuses THEN 'failed' ELSE 'pending' END AS fate,
           date_diff('microsecond', min(occurred_at) FILTER (status = 'accepted'),
                     min(occurred_at) FILTER (status = 'delivered')) / 1e6 AS seconds
    FROM provider_deliveries
    GROUP BY campaign_id, run_date, message_id
)
SELECT campaign_id, run_date, count(*) AS messages,
       count(*) FILTER (fate = 'delivered') AS delivered, count(*) FILTER (fate = 'bounced') AS bounced,
       count(*) FILTER (fate = 'failed') AS failed, count(*) FILTER (fate = 'pending') AS pending,
       count(*) FILTER (list_has_any(statuses, ['unsubscribed', 'complained'])) AS opted_out,
       delivered / count(*) AS delivery_rate, median(seconds) FILTER (seconds >= 0) AS median_seconds
FROM messages
GROUP BY campaign_id, run_date
