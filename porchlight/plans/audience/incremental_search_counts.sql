SELECT renter_id, count(*) AS search_count, count(*) >= 3 AS qualifies FROM {{filter_activity_window}} GROUP BY ALL
