SELECT retry.attempt, earlier.response_class AS reason, count(*) AS retries, count(*) FILTER (accepted) AS successes,
       coalesce(sum(batch_size) FILTER (accepted), 0)::BIGINT AS recipients_rescued,
       successes / retries AS success_rate
FROM {{logged_calls}} AS retry
JOIN {{classify_responses}} AS earlier
  ON earlier.batch_id = retry.batch_id AND earlier.attempt + 1::BIGINT = retry.attempt
GROUP BY retry.attempt, earlier.response_class
