-- Each call once, with what its status means and whether it is its batch's last.
SELECT *, (status_code BETWEEN 200 AND 299) IS TRUE AS accepted,
       status_code IS NULL OR status_code = 429 OR status_code BETWEEN 500 AND 599 AS retryable,
       attempt = max(attempt) OVER (PARTITION BY batch_id) AS is_last
FROM (SELECT DISTINCT ON (batch_id, attempt) * FROM send_attempts)
