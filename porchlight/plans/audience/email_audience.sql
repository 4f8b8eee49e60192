WITH chosen AS (
    SELECT DISTINCT ON (renter_id) renter_id, email, last_login
    FROM {{reachable_profiles}}
    WHERE subscription_status = 'churned' AND email_consent AND has_email
      AND DATE '2024-04-25' - last_login::DATE > 30 AND coalesce(dnd_until::DATE < DATE '2024-04-25', true)
    ORDER BY renter_id, last_login DESC, email
)
SELECT *, DATE '2024-04-25' - last_login::DATE AS days_since_login,
       renter_id IN (SELECT renter_id FROM {{build_audience}}) AS also_sms
FROM chosen JOIN {{activity_counts}} USING (renter_id) ANTI JOIN suppression_list USING (renter_id)
