WITH sends AS (
    SELECT *, run_date - (row_number() OVER (PARTITION BY campaign_id, renter_id ORDER BY run_date))::INT AS streak,
           (SELECT count(*) FROM {{ledger_entries}} AS other
            WHERE (other.campaign_id, other.renter_id) = (l.campaign_id, l.renter_id)
              AND other.run_date - l.run_date BETWEEN 0 AND 6) AS in_week
    FROM {{ledger_entries}} AS l
)
SELECT campaign_id, renter_id, count(*) AS sends, min(run_date) AS first_date, max(run_date) AS last_date,
       max(in_streak) AS longest_streak, max(in_week) AS busiest_week
FROM (SELECT *, count(*) OVER (PARTITION BY campaign_id, renter_id, streak) AS in_streak FROM sends)
GROUP BY ALL
HAVING count(*) > 1
