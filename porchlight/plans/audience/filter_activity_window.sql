FROM renter_activity
WHERE renter_id IS NOT NULL AND event_type = 'search' AND DATE '2024-04-25' - event_timestamp::DATE BETWEEN 1 AND 90
