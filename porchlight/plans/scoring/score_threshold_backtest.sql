SELECT model_version, threshold_pct,
       count(*) FILTER (probability >= threshold_pct / 100) AS selected,
       count(*) FILTER (probability >= threshold_pct / 100 AND did_convert) AS converted,
       count(*) FILTER (probability < threshold_pct / 100 AND did_convert) AS missed,
       converted / nullif(selected, 0) AS hit_rate, converted / nullif(converted + missed, 0) AS recall
FROM (SELECT *, unnest(generate_series(0, 90, 10))::INT AS threshold_pct FROM {{labelled_scores}})
GROUP BY model_version, threshold_pct
