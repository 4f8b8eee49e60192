SELECT DISTINCT ON (renter_id) renter_id, email, phone, last_login
FROM {{textable_profiles}}
WHERE subscription_status = 'churned'
ORDER BY renter_id, last_login DESC, phone, email
