"""Jobs that report on runs, the provider and the workers."""
