SELECT campaign_id, renter_id, phone, search_count, probability
FROM {{base_audiences}} JOIN {{latest_score}} USING (renter_id, model_version)
WHERE probability >= score_threshold
