WITH decided AS (
    SELECT *, CASE WHEN (SELECT decision FROM {{validate_audience}}) != 'pass' THEN 'blocked'
                   WHEN sent_before THEN 'skipped' ELSE 'sent' END AS outcome
    FROM {{audience_with_history}}
)
SELECT renter_id, outcome, (outcome = 'sent')::INTEGER AS messages, if(outcome = 'sent', 'run-1', NULL) AS sent_by,
       outcome = 'sent' OR sent_before AS in_ledger
FROM decided
