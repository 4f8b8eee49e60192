SELECT batch_id, attempt, status_code,
       CASE WHEN accepted THEN 'success' WHEN NOT retryable THEN 'permanent_failure'
            WHEN status_code IS NULL THEN 'exception' WHEN status_code = 429 THEN 'rate_limited'
            ELSE 'transient_error' END AS response_class
FROM {{logged_calls}}
