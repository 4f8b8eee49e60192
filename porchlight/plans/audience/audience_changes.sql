WITH states AS (SELECT *, last_login IS NOT NULL AS profile, search_count >= 3 AS searches FROM {{daily_eligibility}})
SELECT today.run_date, today.renter_id,
       if(today.profile AND today.searches, 'entered', 'left') AS change,
       CASE WHEN today.profile <> eve.profile AND today.searches <> eve.searches THEN 'both'
            WHEN today.profile <> eve.profile THEN 'profile' ELSE 'searches' END AS cause,
       today.search_count
FROM states AS today JOIN states AS eve ON eve.renter_id = today.renter_id AND eve.run_date = today.run_date - 1
WHERE (today.profile AND today.searches) <> (eve.profile AND eve.searches)
