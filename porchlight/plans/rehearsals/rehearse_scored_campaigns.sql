WITH visible AS (FROM renter_send_scores WHERE scored_at BETWEEN '2024-04-25 00:00:00' AND '2024-04-25 06:00:00'),
latest AS (
    SELECT DISTINCT ON (renter_id, model_version) renter_id, model_version,
           if(isnan(predicted_conversion_probability), NULL, predicted_conversion_probability) AS probability
    FROM visible ORDER BY renter_id, model_version, scored_at DESC, probability DESC
),
modes AS (
    SELECT campaign_id,
           CASE WHEN model_version IN (SELECT model_version FROM visible) THEN 'scored'
                WHEN timeout_action IN ('send_unfiltered', 'fail') THEN timeout_action ELSE 'skip' END AS mode
    FROM campaign_config
),
members AS (
    SELECT campaign_id, renter_id, run_date AS sent_on
    FROM {{base_audiences}} JOIN modes USING (campaign_id) LEFT JOIN latest USING (renter_id, model_version)
    LEFT JOIN (FROM {{ledger_entries}} WHERE run_date = DATE '2024-04-25') USING (campaign_id, renter_id)
    WHERE mode = 'send_unfiltered' OR mode = 'scored' AND probability >= score_threshold
),
gated AS (
    SELECT campaign_id, mode, count(renter_id) AS audience_count, count(sent_on) AS sent_before,
           CASE WHEN mode = 'fail' THEN 'failed' WHEN audience_count = 0 THEN 'skipped'
                WHEN audience_count > max_audience THEN 'failed' ELSE 'success' END AS status
    FROM modes LEFT JOIN members USING (campaign_id) LEFT JOIN {{historical_average}} USING (campaign_id)
    GROUP BY campaign_id, mode, max_audience
)
SELECT campaign_id, mode, audience_count, if(status = 'success', audience_count - sent_before, 0) AS total_sent,
       if(status = 'success', sent_before, 0) AS total_skipped, status
FROM gated
