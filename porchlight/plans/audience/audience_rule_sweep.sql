WITH grid AS (
    SELECT *, unnest([1, 3, 5, 10]) AS min_searches
    FROM (SELECT *, unnest([14, 30, 60, 90]) AS inactive_days FROM (SELECT unnest([30, 60, 90]) AS window_days))
),
searchers AS (
    SELECT window_days, inactive_days, min_searches, renter_id
    FROM grid JOIN renter_activity ON DATE '2024-04-25' - event_timestamp::DATE BETWEEN 1 AND window_days
    WHERE event_type = 'search'
    GROUP BY ALL HAVING count(*) >= min_searches
),
contactable AS (
    FROM {{reachable_profiles}} ANTI JOIN suppression_list USING (renter_id)
    WHERE subscription_status = 'churned' AND sms_consent AND has_phone
      AND coalesce(dnd_until::DATE < DATE '2024-04-25', true)
),
members AS (
    FROM searchers SEMI JOIN contactable
      ON contactable.renter_id = searchers.renter_id AND DATE '2024-04-25' - last_login::DATE > inactive_days
)
SELECT window_days, inactive_days, min_searches, count(renter_id) AS audience_size
FROM grid LEFT JOIN members USING (window_days, inactive_days, min_searches)
GROUP BY ALL
