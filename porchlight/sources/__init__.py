"""Source table readers and persistence for campaign tables on shared storage."""
