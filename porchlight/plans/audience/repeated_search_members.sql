SELECT renter_id, search_count, count(*) AS distinct_searches
FROM (SELECT DISTINCT * FROM {{filter_activity_window}})
JOIN {{build_audience}} USING (renter_id)
GROUP BY renter_id, search_count
HAVING distinct_searches < 3
