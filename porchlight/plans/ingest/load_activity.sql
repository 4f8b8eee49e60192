SELECT CASE WHEN renter_id IS NOT NULL THEN event_timestamp::DATE END AS event_date,
       count(*) AS event_rows,
       count(*) FILTER (event_type = 'search') AS search_rows,
       count(DISTINCT renter_id) AS renters
FROM renter_activity
GROUP BY 1
