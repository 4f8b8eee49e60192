-- The ledger as the set that it stands for.
SELECT DISTINCT * FROM sent_ledger
