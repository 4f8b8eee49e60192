WITH calls AS {{logged_calls}}
SELECT retry.batch_id, retry.attempt, retry.campaign_id,
       floor(date_diff('microsecond', before.attempted_at, retry.attempted_at) / 1000
             - if(isfinite(before.latency_ms) AND before.latency_ms >= 0, before.latency_ms, 0))::BIGINT AS waited_ms,
       CASE WHEN NOT will_retry THEN 'not_allowed' WHEN waited_ms < 1000 * min_delay THEN 'too_early'
            WHEN waited_ms - 1000 * max_delay > 1000 THEN 'too_late' END AS verdict
FROM calls AS before
JOIN {{retry_schedule}} USING (batch_id, attempt)
JOIN calls AS retry ON retry.batch_id = before.batch_id AND retry.attempt = before.attempt + 1
WHERE verdict IS NOT NULL
