"""Jobs that prepare a send or analyse the call log of past sends. None of them calls the provider."""
