FROM renter_profiles WHERE subscription_status = 'churned'
