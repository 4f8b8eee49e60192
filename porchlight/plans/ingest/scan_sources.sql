WITH cells AS (
    SELECT 'renter_activity' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM renter_activity)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'renter_profiles', * FROM (SELECT COLUMNS(*)::VARCHAR FROM renter_profiles)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'suppression_list', * FROM (SELECT COLUMNS(*)::VARCHAR FROM suppression_list)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'renter_send_scores', * FROM (SELECT COLUMNS(*)::VARCHAR FROM renter_send_scores)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
),
judged AS (
    SELECT *, true AS present, CASE column_name
        WHEN 'event_type'
            THEN value IN ('page_view', 'search', 'application_start', 'application_complete', 'lease_signed')
        WHEN 'channel' THEN value IN ('web', 'ios', 'android')
        WHEN 'subscription_status' THEN value IN ('active', 'churned', 'never_subscribed')
        WHEN 'suppression_reason' THEN value IN ('unsubscribed', 'bounced', 'complained', 'dnc_registry')
        WHEN 'predicted_conversion_probability' THEN try_cast(value AS DOUBLE) BETWEEN 0 AND 1
        ELSE regexp_matches(value, '[^\s\x0B\x85\p{Z}]') END AS valid
    FROM cells
)
SELECT table_name, column_name, count(present) AS row_count, count(present) - count(value) AS null_count,
       count(*) FILTER (NOT valid) AS invalid_count
FROM information_schema.columns LEFT JOIN judged USING (table_name, column_name)
WHERE table_name IN ('renter_activity', 'renter_profiles', 'suppression_list', 'renter_send_scores')
GROUP BY ALL
