-- The renters who are left after each rule.
WITH s1 AS (FROM {{reachable_profiles}} WHERE renter_id IS NOT NULL),
s2 AS (FROM s1 WHERE subscription_status = 'churned'),
s3 AS (FROM s2 WHERE sms_consent),
s4 AS (FROM s3 WHERE has_phone),
s5 AS (FROM s4 WHERE last_login < TIMESTAMP '2024-03-26'),
s6 AS (FROM s5 WHERE coalesce(dnd_until < TIMESTAMP '2024-04-25', true)),
s7 AS (FROM s6 SEMI JOIN {{activity_counts}} USING (renter_id)),
s8 AS (FROM s7 ANTI JOIN suppression_list USING (renter_id))
SELECT 1 AS stage, renter_id FROM s1 UNION SELECT 2, renter_id FROM s2
UNION SELECT 3, renter_id FROM s3 UNION SELECT 4, renter_id FROM s4
UNION SELECT 5, renter_id FROM s5 UNION SELECT 6, renter_id FROM s6
UNION SELECT 7, renter_id FROM s7 UNION SELECT 8, renter_id FROM s8
