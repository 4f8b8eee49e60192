WITH handled AS (
    SELECT campaign_id, run_date, renter_id, count(DISTINCT message_id) AS messages
    FROM provider_deliveries WHERE run_date IS NOT NULL AND renter_id IS NOT NULL GROUP BY ALL
)
SELECT campaign_id, run_date,
       count(*) FILTER (messages = 1 AND recorded) AS matched,
       count(*) FILTER (messages IS NULL) AS ledger_only,
       count(*) FILTER (messages = 1 AND recorded IS NULL) AS provider_only,
       count(*) FILTER (messages > 1) AS duplicated,
       ledger_only + provider_only + duplicated AS differences, differences > 0 AS alert
FROM (SELECT *, true AS recorded FROM {{ledger_entries}}) FULL JOIN handled USING (campaign_id, run_date, renter_id)
GROUP BY campaign_id, run_date
