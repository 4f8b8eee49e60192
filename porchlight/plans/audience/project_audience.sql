SELECT *, DATE '2024-04-25' - last_login::DATE AS days_since_login FROM {{exclude_suppressed}}
