-- Every unsuppressed renter on every date from 2024-04-11 to 04-25, with that date's chosen profile row and searches.
WITH days AS (SELECT DATE '2024-04-11' + n::INT AS run_date FROM range(15) AS numbers(n)),
chosen AS (
    SELECT DISTINCT ON (run_date, renter_id) run_date, renter_id, email, phone, last_login
    FROM days JOIN {{reachable_profiles}}
      ON run_date - last_login::DATE > 30 AND coalesce(dnd_until::DATE < run_date, true)
    WHERE subscription_status = 'churned' AND sms_consent AND has_phone
    ORDER BY run_date, renter_id, last_login DESC, phone, email
),
counted AS (
    SELECT run_date, renter_id, count(*) AS searches
    FROM days JOIN renter_activity ON run_date - event_timestamp::DATE BETWEEN 1 AND 90
    WHERE event_type = 'search'
    GROUP BY ALL
),
renter_days AS (
    SELECT DISTINCT renter_id, unnest((SELECT list(run_date) FROM days)) AS run_date
    FROM renter_profiles ANTI JOIN suppression_list USING (renter_id)
    WHERE renter_id IS NOT NULL
)
SELECT run_date, renter_id, email, phone, last_login, coalesce(searches, 0) AS search_count
FROM renter_days LEFT JOIN chosen USING (run_date, renter_id) LEFT JOIN counted USING (run_date, renter_id)
