FROM renter_profiles WHERE sms_consent
