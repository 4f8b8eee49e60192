WITH covered AS (
    SELECT *, 10 * count(probability) OVER campaign >= 9 * count(*) OVER campaign AS is_full
    FROM {{base_audiences}} LEFT JOIN {{latest_score}} USING (renter_id, model_version)
    WINDOW campaign AS (PARTITION BY campaign_id)
)
SELECT campaign_id, renter_id, probability, if(is_full, 'full', 'partial') AS tier,
       if(is_full, score_threshold, greatest(score_threshold, 0.6)) AS threshold_used
FROM covered
WHERE probability >= threshold_used
