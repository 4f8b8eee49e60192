WITH RECURSIVE contacts AS (
    SELECT renter_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM renter_profiles WHERE renter_id IS NOT NULL AND length(contact) >= 7
    UNION
    SELECT renter_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM renter_profiles WHERE renter_id IS NOT NULL AND contains(email, '@')
),
spokes AS (SELECT renter_id, min(renter_id) OVER (PARTITION BY contact) AS hub FROM contacts),
links AS (SELECT renter_id AS source, hub AS target FROM spokes UNION SELECT hub, renter_id FROM spokes),
reached(renter_id, origin) AS (
    SELECT DISTINCT renter_id, renter_id FROM renter_profiles WHERE renter_id IS NOT NULL
    UNION
    SELECT target, origin FROM reached JOIN links ON source = renter_id WHERE origin < target
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT renter_id, min(origin) AS group_id FROM reached GROUP BY renter_id)
