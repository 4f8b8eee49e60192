FROM {{latest_profile}} JOIN {{activity_counts}} USING (renter_id)
