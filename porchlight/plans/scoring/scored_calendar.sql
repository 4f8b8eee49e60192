-- Every date from the earliest score to the latest.
SELECT unnest(generate_series(min(scored_at)::DATE, max(scored_at)::DATE, INTERVAL 1 DAY))::DATE AS day
FROM renter_send_scores
