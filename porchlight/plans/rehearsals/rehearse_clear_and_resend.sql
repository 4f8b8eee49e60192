WITH renters AS (
    SELECT renter_id, coalesce(in_audience, false) AS in_audience, coalesce(sent_before, false) AS sent_before
    FROM (SELECT renter_id, true AS in_audience FROM {{build_audience}})
    FULL JOIN (SELECT renter_id, true AS sent_before FROM {{load_sent_ledger}}) USING (renter_id)
),
others AS (
    SELECT renter_id, count(*) AS entries FROM {{ledger_entries}}
    WHERE campaign_id != 'reactivation_sms' OR run_date != DATE '2024-04-25' GROUP BY ALL
)
SELECT renter_id, sent_before, if(in_audience, if(sent_before, 1, 2), 0) AS messages, in_audience AS in_ledger,
       coalesce(entries, 0) AS other_entries
FROM renters LEFT JOIN others USING (renter_id)
