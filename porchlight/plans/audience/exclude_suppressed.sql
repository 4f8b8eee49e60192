FROM {{join_profiles_activity}} ANTI JOIN suppression_list USING (renter_id)
