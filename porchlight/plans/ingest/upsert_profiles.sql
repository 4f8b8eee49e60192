FROM renter_profiles
WHERE renter_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY renter_id
    ORDER BY last_login DESC, phone, email, subscription_status, sms_consent, email_consent, dnd_until, created_at
) = 1
