SELECT renter_id, count(*) AS search_count FROM {{filter_activity_window}} GROUP BY renter_id HAVING count(*) >= 3
