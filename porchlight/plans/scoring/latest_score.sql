SELECT renter_id, model_version, probability, scored_at, score_rows
FROM {{daily_scores}}
WHERE score_date = DATE '2024-04-25' AND from_latest = 1
