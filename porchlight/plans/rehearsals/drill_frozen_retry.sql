WITH frozen AS (
    SELECT DISTINCT ON (renter_id, model_version) renter_id, model_version,
           if(isnan(predicted_conversion_probability), NULL, predicted_conversion_probability) AS score
    FROM renter_send_scores WHERE scored_at BETWEEN '2024-04-25 00:00:00' AND '2024-04-25 06:00:00'
    ORDER BY renter_id, model_version, scored_at DESC, score DESC
),
candidates AS (
    SELECT *, CASE WHEN mode = 'send_unfiltered' THEN 'unfiltered'
                   WHEN 10 * count(score) OVER campaign >= 9 * count(*) OVER campaign THEN 'full'
                   ELSE 'partial' END AS tier
    FROM {{base_audiences}} JOIN (SELECT campaign_id, mode FROM {{rehearse_scored_campaigns}}) USING (campaign_id)
    LEFT JOIN frozen USING (renter_id, model_version)
    WHERE mode IN ('scored', 'send_unfiltered')
    WINDOW campaign AS (PARTITION BY campaign_id)
),
members AS (
    SELECT campaign_id, renter_id, tier, if(tier = 'unfiltered', NULL, score) AS probability,
           if(run_date IS NULL, 'sent', 'skipped') AS outcome
    FROM candidates
    LEFT JOIN (FROM {{ledger_entries}} WHERE run_date = DATE '2024-04-25') USING (campaign_id, renter_id)
    WHERE tier = 'unfiltered' OR score >= if(tier = 'full', score_threshold, greatest(score_threshold, 0.6))
)
SELECT members.*, count(*) FILTER (outcome = 'sent') OVER campaign AS reported_sent
FROM members LEFT JOIN {{historical_average}} USING (campaign_id)
WINDOW campaign AS (PARTITION BY campaign_id)
QUALIFY max_audience IS NULL OR count(*) OVER campaign <= max_audience
