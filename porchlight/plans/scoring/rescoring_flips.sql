WITH renters AS (
    SELECT campaign_id, score_date, renter_id, count(DISTINCT scored_at) > 1 AS was_rescored,
           bool_or(from_earliest = 1 AND (probability >= score_threshold) IS TRUE) AS passed,
           bool_or(from_latest = 1 AND (probability >= score_threshold) IS TRUE) AS passes
    FROM {{daily_scores}} JOIN campaign_config USING (model_version)
    GROUP BY ALL
)
SELECT campaign_id, score_date, count(*) AS renters, count(*) FILTER (was_rescored) AS rescored,
       count(*) FILTER (passes AND NOT passed) AS gained, count(*) FILTER (passed AND NOT passes) AS lost
FROM renters
GROUP BY ALL
