SELECT *, run_date - last_login::DATE AS days_since_login
FROM {{daily_eligibility}}
WHERE run_date >= DATE '2024-04-12' AND last_login IS NOT NULL AND search_count >= 3
