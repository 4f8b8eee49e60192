FROM renter_profiles WHERE DATE '2024-04-25' - last_login::DATE > 30
