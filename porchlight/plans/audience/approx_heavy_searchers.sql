SELECT renter_id, count(*) AS estimated_searches, (sum(count(*)) OVER ())::BIGINT AS total_searches
FROM {{filter_activity_window}}
GROUP BY renter_id
QUALIFY estimated_searches * 500 > total_searches
