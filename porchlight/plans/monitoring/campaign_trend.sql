WITH weeks AS (
    SELECT campaign_id, date_trunc('week', run_date)::DATE AS week_start, count(*) AS runs,
           sum(audience_count)::BIGINT AS audience, sum(total_sent)::BIGINT AS sent,
           sum(total_failed)::BIGINT AS failed, sum(total_skipped)::BIGINT AS skipped
    FROM (SELECT DISTINCT * FROM campaign_runs WHERE status = 'success')
    GROUP BY ALL
)
SELECT weeks.*, before.sent AS previous_sent, (weeks.sent - before.sent) / nullif(before.sent, 0) AS sent_change
FROM weeks LEFT JOIN weeks AS before
  ON before.campaign_id = weeks.campaign_id AND before.week_start = weeks.week_start - 7
