"""Live tables maintained by Structured Streaming.

Each ``track_*`` function takes a streaming DataFrame and a store, and returns a :class:`~.live.LiveTable` that has
not been started. Results depend only on event time, never on arrival order or micro-batch boundaries.
"""
