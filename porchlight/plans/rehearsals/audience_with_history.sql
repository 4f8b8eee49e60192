-- The day's audience, and whether the ledger holds each renter for that day's reactivation message.
SELECT renter_id, renter_id IN (SELECT renter_id FROM {{load_sent_ledger}}) AS sent_before FROM {{build_audience}}
