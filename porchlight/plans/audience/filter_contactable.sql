SELECT * EXCLUDE (has_phone, has_email) FROM {{reachable_profiles}} WHERE has_phone
