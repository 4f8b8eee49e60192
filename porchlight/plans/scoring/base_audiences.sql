-- Each configured campaign's audience before the model filter.
SELECT DISTINCT ON (campaign_id, renter_id) campaign_config.*, renter_id, phone, search_count
FROM {{textable_profiles}}
JOIN {{activity_counts}} USING (renter_id)
ANTI JOIN suppression_list USING (renter_id)
JOIN campaign_config ON segment = subscription_status || '_renters'
ORDER BY campaign_id, renter_id, last_login DESC, phone
