FROM renter_send_scores WHERE scored_at::DATE = DATE '2024-04-25' AND model_version = 'v3.2.0'
