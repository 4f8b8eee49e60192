-- Each renter's score rows per model and day, with NaN as null, numbered from the latest and from the earliest.
SELECT renter_id, model_version, scored_at::DATE AS score_date, scored_at,
       CASE WHEN NOT isnan(predicted_conversion_probability) THEN predicted_conversion_probability END AS probability,
       row_number() OVER (same_day ORDER BY scored_at DESC, probability DESC) AS from_latest,
       row_number() OVER (same_day ORDER BY scored_at, probability DESC) AS from_earliest,
       count(*) OVER same_day AS score_rows
FROM renter_send_scores
WHERE renter_id IS NOT NULL AND model_version IS NOT NULL AND scored_at IS NOT NULL
WINDOW same_day AS (PARTITION BY renter_id, model_version, scored_at::DATE)
