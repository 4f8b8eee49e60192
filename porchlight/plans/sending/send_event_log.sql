SELECT batch_id, attempt, event, level, campaign_id, batch_size, status_code, latency_ms, error
FROM {{logged_calls}}
JOIN (VALUES ('batch_attempt', 'info'), ('rate_limited', 'warning'), ('transient_error', 'warning'),
             ('batch_exception', 'warning'), ('batch_permanent_failure', 'error'),
             ('batch_retries_exhausted', 'error'), ('batch_dropped', 'error'), ('persist_failed', 'error')
     ) AS kinds(event, level)
  ON CASE event WHEN 'batch_attempt' THEN status_code IS NOT NULL
                WHEN 'rate_limited' THEN status_code = 429
                WHEN 'transient_error' THEN status_code BETWEEN 500 AND 599
                WHEN 'batch_exception' THEN status_code IS NULL
                WHEN 'batch_permanent_failure' THEN NOT accepted AND NOT retryable
                WHEN 'batch_retries_exhausted' THEN retryable AND attempt >= 4
                WHEN 'batch_dropped' THEN NOT accepted AND (NOT retryable OR attempt >= 4)
                ELSE accepted AND error IS NOT NULL END
