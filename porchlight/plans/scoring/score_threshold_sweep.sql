WITH audience AS {{build_audience}},
latest AS {{latest_score}},
grid AS (SELECT DISTINCT model_version, unnest(generate_series(0, 100, 5))::INT AS threshold_pct FROM latest),
members AS (FROM latest SEMI JOIN audience USING (renter_id))
SELECT grid.model_version, threshold_pct, count(probability) AS audience_size,
       coalesce(sum(probability), 0) AS expected_conversions,
       count(probability) / nullif((SELECT count(*) FROM audience), 0) AS kept_share
FROM grid LEFT JOIN members ON members.model_version = grid.model_version AND probability >= threshold_pct / 100
GROUP BY grid.model_version, threshold_pct
