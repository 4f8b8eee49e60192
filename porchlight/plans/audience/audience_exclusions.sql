SELECT renter_id, stage, rule
FROM (SELECT renter_id, max(stage) + 1 AS stage FROM {{funnel_members}} GROUP BY renter_id)
JOIN {{audience_funnel}} USING (stage)
