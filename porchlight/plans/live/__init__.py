"""Jobs that replay historical data through the queries in :mod:`porchlight.streaming`."""
