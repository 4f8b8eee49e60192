"""Jobs that derive call, batch and run outcomes from the sender's call log."""

from pyspark.sql import DataFrame, SparkSession

from porchlight.operators import calls
from porchlight.sources.appendable import collect_run_dates
from porchlight.sources.store import Store
from porchlight.sources.tables import read_table, read_tables


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every provider response as a success, rate limit, transient error, permanent failure or exception."""
    return calls.classify_responses(read_table(spark, data_dir, "send_attempts"))


def retry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retry decision and backoff delay for every logged call.

    A 429, a 5xx or a missing response is retried, up to five attempts in total. The delay is between ``min_delay`` and
    ``max_delay`` seconds and doubles with each attempt, unless a 429 specifies Retry-After in seconds.
    """
    return calls.retry_schedule(read_table(spark, data_dir, "send_attempts"))


def batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each batch's outcome from its last logged call.

    The outcome is 'sent', 'persist_failed' (accepted but not recorded), 'rejected' (permanent failure), 'exhausted'
    (no retries left) or 'unfinished' (the log ends with a retry still pending).
    """
    return calls.batch_outcomes(read_table(spark, data_dir, "send_attempts"))


def logged_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's sent and failed recipients from the call log."""
    return calls.logged_totals(read_table(spark, data_dir, "send_attempts"))


def send_event_log(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Derive log events from the sender's calls and append the new ones to the event table.

    One call can produce several events, such as an attempt, a transient error and a dropped batch, each with its own
    log level. A central table avoids searching log files on each host. The table is partitioned by run date, and only
    the dates in the log are checked for existing events. Returns the full table.
    """
    attempts = read_table(spark, data_dir, "send_attempts")
    table = Store(spark, store_dir).send_events
    table.record(calls.derive_call_events(attempts), collect_run_dates(attempts))
    return table.read().drop("run_date")


def failed_recipient_backlog(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Store the retry backlog of renters who were not messaged because their batch was dropped.

    A dropped batch does not fail its run, so nothing else surfaces these renters. Renters who were eventually sent
    that day's message, or who are suppressed, are excluded.
    """
    sources = read_tables(
        spark, data_dir, "send_attempts", "sent_ledger", "suppression_list"
    )
    return Store(spark, store_dir).replace(
        "retry_backlog", calls.failed_recipient_backlog(*sources)
    )
