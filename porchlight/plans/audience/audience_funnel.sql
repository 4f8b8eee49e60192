SELECT stage, rule, count(renter_id) AS remaining,
       coalesce(lag(remaining) OVER (ORDER BY stage) - remaining, 0) AS removed
FROM (VALUES (1, 'profile'), (2, 'status'), (3, 'consent'), (4, 'phone'),
             (5, 'inactive'), (6, 'dnd'), (7, 'searches'), (8, 'suppression')) AS rules(stage, rule)
LEFT JOIN {{funnel_members}} USING (stage)
GROUP BY stage, rule
