SELECT scope, renter_id, phone, if(EXISTS (
    FROM sent_ledger AS l
    WHERE l.campaign_id = 'reactivation_sms' AND l.renter_id = a.renter_id
      AND (scope = 'campaign' OR run_date = DATE '2024-04-25')
), 'skipped', 'pending') AS action
FROM (SELECT *, unnest(['run_date', 'campaign']) AS scope FROM {{build_audience}}) AS a
