SELECT renter_id, status AS suppression_reason, min(occurred_at) AS suppressed_at,
       NOT EXISTS (FROM suppression_list AS s WHERE s.renter_id = d.renter_id) AS newly_suppressed
FROM provider_deliveries AS d
WHERE renter_id IS NOT NULL AND status IN ('bounced', 'unsubscribed', 'complained')
  AND NOT EXISTS (FROM suppression_list AS s WHERE s.renter_id = d.renter_id AND s.suppression_reason = d.status)
GROUP BY renter_id, status
