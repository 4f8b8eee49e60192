-- The result of drill_resend without its jittered waits.
SELECT batch_id, len(renter_ids)::INT AS recipients, [1, 2, 1, 5, 2][turn] AS calls,
       [200, 200, 400, 503, 200][turn] AS last_status, if(last_status = 200, 'sent', 'failed') AS outcome
FROM (SELECT *, (batch_id % 5 + 5) % 5 + 1 AS turn FROM {{logged_calls}})
WHERE is_last AND NOT accepted AND len(renter_ids) > 0
