WITH newest AS (FROM renter_profiles QUALIFY last_login = max(last_login) OVER (PARTITION BY renter_id))
SELECT renter_id, max(newest.last_login) AS newest_login,
       bool_or(sms_consent IS NOT TRUE) AS no_consent,
       bool_or(subscription_status IS DISTINCT FROM 'churned') AS not_churned,
       bool_or(newest.last_login >= TIMESTAMP '2024-03-26') AS recent_login,
       bool_or((dnd_until >= TIMESTAMP '2024-04-25') IS TRUE) AS dnd_active,
       bool_or(newest.phone IS DISTINCT FROM audience.phone) AS other_phone
FROM {{build_audience}} AS audience JOIN newest USING (renter_id)
GROUP BY renter_id
HAVING no_consent OR not_churned OR recent_login OR dnd_active OR other_phone
