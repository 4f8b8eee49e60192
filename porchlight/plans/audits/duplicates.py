"""Jobs that detect duplicate messages, each using a different data source."""

from pyspark.sql import DataFrame, SparkSession

from porchlight.operators import callbacks, calls, contact_history, reports
from porchlight.sources import sent_logs
from porchlight.sources.tables import read_table


def duplicate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign days that were reported as successful more than once.

    A single run in ``run_ids`` means the report was only inserted twice. Multiple ``sending_runs`` mean that different
    runs sent messages, which should be checked with ``duplicate_sends``.
    """
    return reports.duplicate_runs(read_table(spark, data_dir, "campaign_runs"))


def duplicate_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find renters who received the same campaign more than once in a day, based on provider callbacks.

    The ledger is deduplicated and cannot show this. Messages are identified by id, so duplicate callbacks are not
    counted as duplicate sends.
    """
    return callbacks.find_duplicate_sends(
        read_table(spark, data_dir, "provider_deliveries")
    )


def duplicate_risk_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count potentially duplicated messages per batch, based on the call log.

    A call with no response may still have reached the provider before it was retried, and an accepted batch that is
    missing from the ledger is resent on a rerun.
    """
    return calls.duplicate_risk_batches(read_table(spark, data_dir, "send_attempts"))


def cross_worker_double_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find renters who appear in the sent logs of multiple hosts for the same campaign and day.

    Sent logs were stored on each worker's local disk, so a retry on another host had no record of earlier sends.
    """
    logs = sent_logs.parse_sent_logs(read_table(spark, data_dir, "worker_files"))
    return sent_logs.cross_worker_double_sends(sent_logs.extract_ledger_entries(logs))


def repeat_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a renter receives the same campaign on different days.

    By default, sends are deduplicated only within a day. Long streaks or high weekly counts suggest sending with
    scope 'campaign' instead.
    """
    return contact_history.repeat_contacts(read_table(spark, data_dir, "sent_ledger"))
