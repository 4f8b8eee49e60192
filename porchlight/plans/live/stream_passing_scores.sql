SELECT campaign_id, score_date, renter_id, probability, scored_at
FROM {{daily_scores}} JOIN campaign_config USING (model_version)
WHERE from_latest = 1 AND probability >= score_threshold
