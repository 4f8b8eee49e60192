"""Full-scale dry runs of the production send path, using a fake provider and temporary copies of the ledger and reports.

No real messages are sent and no production tables change, so these are safe to run before a launch or after an upgrade.
"""
