WITH model_days AS (
    SELECT DISTINCT model_version, unnest((SELECT list(day) FROM {{scored_calendar}})) AS score_date
    FROM campaign_config
),
arrivals AS (
    SELECT d.model_version, score_date, count(scored_at) AS score_rows, count(DISTINCT renter_id) AS renters,
           min(scored_at) AS first_scored_at, score_rows >= 1 AS ready
    FROM model_days AS d
    LEFT JOIN renter_send_scores AS s ON s.model_version = d.model_version AND scored_at::DATE = score_date
    GROUP BY d.model_version, score_date
)
SELECT *, (score_date - (
    SELECT max(score_date) FROM arrivals AS earlier
    WHERE earlier.model_version = a.model_version AND earlier.ready AND earlier.score_date <= a.score_date
))::INT AS days_stale
FROM arrivals AS a
