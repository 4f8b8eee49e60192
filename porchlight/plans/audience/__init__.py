"""Jobs that build and analyse audiences."""
