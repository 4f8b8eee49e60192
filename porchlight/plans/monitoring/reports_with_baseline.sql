-- Each distinct report with the mean audience of its campaign's successes 1 to 14 days earlier.
SELECT DISTINCT *, (
    SELECT avg(audience_count) FROM campaign_runs AS earlier
    WHERE earlier.campaign_id = r.campaign_id AND earlier.status = 'success'
      AND r.run_date - earlier.run_date BETWEEN 1 AND 14
) AS baseline
FROM campaign_runs AS r
