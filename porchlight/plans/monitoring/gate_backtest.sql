WITH judged AS (
    SELECT *, unnest([1.25, 1.5, 2, 3, 5]::DOUBLE[]) AS max_growth
    FROM {{audience_anomalies}}
    WHERE baseline > 0 AND audience_count > 0
)
SELECT campaign_id, max_growth, count(*) AS runs,
       count(*) FILTER (audience_count > baseline * max_growth) AS runs_blocked,
       coalesce(sum(audience_count) FILTER (audience_count > baseline * max_growth), 0)::BIGINT AS recipients_blocked
FROM judged
GROUP BY ALL
