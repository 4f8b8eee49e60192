-- Profile rows with whether phone and email hold anything but Unicode white space.
SELECT *,
       regexp_matches(phone, '[^\s\x0B\x85\p{Z}]') AS has_phone,
       regexp_matches(email, '[^\s\x0B\x85\p{Z}]') AS has_email
FROM renter_profiles
