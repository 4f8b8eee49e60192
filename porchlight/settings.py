"""Shared job defaults. Jobs take them as keyword arguments; selection logic never reads the system clock."""

from datetime import date, timedelta

DEFAULT_CAMPAIGN = "reactivation_sms"
DEFAULT_RUN_DATE = date(2024, 4, 25)
DEFAULT_RUN_ID = "run-1"
DEFAULT_MODEL = "v3.2.0"
DEFAULT_SCORE_THRESHOLD = 0.3

# A daily run starts at 05:00 UTC and has three hours to finish.
RUN_START = timedelta(hours=5)
RUN_TIME_LIMIT = timedelta(hours=3)
