-- Profile rows that meet every rule of 2024-04-25 except the one on status.
SELECT * EXCLUDE (has_phone, has_email)
FROM {{reachable_profiles}}
WHERE renter_id IS NOT NULL AND sms_consent AND has_phone
  AND DATE '2024-04-25' - last_login::DATE > 30 AND coalesce(dnd_until::DATE < DATE '2024-04-25', true)
