WITH members AS (SELECT renter_id, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM {{build_audience}})
SELECT renter_id, phone, if(length(digits) BETWEEN 7 AND 15, 'shared', 'malformed') AS problem,
       if(length(digits) BETWEEN 7 AND 15, count(*) OVER (PARTITION BY digits), NULL) AS holders
FROM members
QUALIFY holders IS DISTINCT FROM 1
