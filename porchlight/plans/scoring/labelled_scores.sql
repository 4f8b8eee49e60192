-- The latest valid scores up to 2024-04-11, and whether a conversion followed within 14 days.
SELECT model_version, probability, EXISTS (
    FROM renter_activity AS a
    WHERE a.renter_id = s.renter_id AND event_type IN ('application_complete', 'lease_signed')
      AND event_timestamp::DATE - score_date BETWEEN 1 AND 14
) AS did_convert
FROM {{daily_scores}} AS s
WHERE from_latest = 1 AND score_date <= DATE '2024-04-11' AND probability BETWEEN 0 AND 1
