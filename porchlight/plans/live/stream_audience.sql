SELECT renter_id, phone, search_count, days_since_login FROM {{build_audience}}
