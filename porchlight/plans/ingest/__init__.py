"""Jobs that validate sources and ingest external data into the stored tables."""
