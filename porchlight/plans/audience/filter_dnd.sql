FROM renter_profiles WHERE coalesce(dnd_until::DATE < DATE '2024-04-25', true)
