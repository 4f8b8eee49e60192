WITH batches AS (
    SELECT batch_id, campaign_id, lane, (batch_id % 7 + 7) % 7 >= 3 AS refused,
           sum(refused::INT) OVER (PARTITION BY campaign_id, lane ORDER BY batch_id ROWS 2 PRECEDING) = 3 AS third
    FROM {{logged_calls}}
    WHERE is_last AND NOT accepted AND len(renter_ids) > 0
)
SELECT batch_id, campaign_id, lane,
       CASE WHEN batch_id > trip THEN 'not_attempted' WHEN refused THEN 'failed' ELSE 'sent' END AS outcome,
       CASE WHEN batch_id > trip THEN 0 WHEN refused THEN 5 ELSE 1 END AS calls,
       (batch_id = trip) IS TRUE AS opened_breaker
FROM (SELECT *, min(batch_id) FILTER (third) OVER (PARTITION BY campaign_id, lane) AS trip FROM batches)
