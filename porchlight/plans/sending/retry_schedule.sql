WITH headers AS (
    SELECT *, CASE WHEN status_code = 429 AND regexp_full_match(retry_after, '[ 0-9eE.+-]+')
                   THEN try_cast(retry_after AS DOUBLE) END AS header,
           CASE WHEN isfinite(header) AND header >= 0 THEN header END AS requested
    FROM {{logged_calls}}
)
SELECT batch_id, attempt, response_class, retryable AND attempt < 4 AS will_retry,
       CASE WHEN retryable THEN coalesce(requested, pow(2, attempt)) END AS min_delay,
       CASE WHEN retryable THEN coalesce(requested + 1, 2 * pow(2, attempt)) END AS max_delay
FROM headers JOIN {{classify_responses}} USING (batch_id, attempt)
