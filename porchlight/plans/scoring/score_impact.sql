WITH candidates AS (
    SELECT campaign_id, renter_id, probability
    FROM {{base_audiences}} LEFT JOIN {{latest_score}} USING (renter_id, model_version)
)
SELECT campaign_id, model_version, count(renter_id) AS size_before, count(probability) AS scored,
       count(*) FILTER (probability >= score_threshold) AS size_after,
       size_after / nullif(size_before, 0) AS filter_ratio,
       quantile_cont(probability, 0.5) AS score_p50, quantile_cont(probability, 0.95) AS score_p95
FROM campaign_config LEFT JOIN candidates USING (campaign_id)
GROUP BY campaign_id, model_version
