"""Jobs that process files collected from workers: JSON sent logs and the sender's text logs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.session import run_concurrently
from porchlight.sources import send_logs, sent_logs
from porchlight.sources.folders import Folder, create_scratch_folder, stage
from porchlight.sources.store import Store
from porchlight.sources.tables import read_table, read_tables

logger = logging.getLogger(__name__)


def check_sent_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the JSON sent logs collected from workers.

    A corrupt log loses the send history on restart. Each file's ``state`` is 'ok', 'untidy' (manually edited),
    'undated', 'corrupt' or 'leftover' (from an incomplete write).
    """
    return sent_logs.check_sent_logs(read_table(spark, data_dir, "worker_files"))


def import_sent_logs(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Import the workers' JSON sent logs into the stored ledger.

    Corrupt logs are quarantined and reported, since treating them as empty would cause duplicate sends.
    Returns each entry found, with its ``files`` count and an ``already_known`` flag. The import is
    idempotent.
    """
    files, source_ledger = read_tables(spark, data_dir, "worker_files", "sent_ledger")
    store = Store(spark, store_dir)
    is_corrupt = F.col("lists").isNull()
    dated_logs = sent_logs.parse_sent_logs(files).dropna(subset="run_date")
    parsed = dated_logs.withColumn("content", F.when(is_corrupt, F.col("content")))
    logs, _ = run_concurrently(
        spark,
        lambda: stage(parsed, "sent-logs"),
        lambda: store.ledger.seed(source_ledger),
    )
    if num_corrupt := store.replace(
        "quarantine/sent_logs", logs.filter(is_corrupt).select(files.columns)
    ).count():
        logger.warning(
            "%d corrupt sent logs are quarantined under %s and not imported",
            num_corrupt,
            store.root.path,
        )

    with store.lease.held():
        entries = sent_logs.compare_with_ledger(
            sent_logs.extract_ledger_entries(logs), store.ledger.read()
        )
        imported = store.replace("imported_sent_logs", entries)
        store.ledger.append(
            store.ledger.without_cleared(imported.filter(~F.col("already_known")))
        )
    return imported


def export_sent_logs(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the ledger as one JSON sent log per campaign and day, for legacy consumers.

    Each file is written atomically. Returns the files as read back, so the result matches what consumers will see.
    """
    folder = (
        Folder(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, "sent-logs")
    )
    sent_logs.write_sent_logs(read_table(spark, data_dir, "sent_ledger"), folder)
    return sent_logs.read_sent_logs(folder)


def sent_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid sent logs as ledger rows with their source host, without importing them."""
    return sent_logs.extract_ledger_entries(
        sent_logs.parse_sent_logs(read_table(spark, data_dir, "worker_files"))
    )


def parse_send_logs(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Parse the sender's text logs into a stored table of typed events.

    Each event keeps its source path and line number. Lines that are truncated, unrecognised or contain invalid values
    go to the table's quarantine partition instead of being dropped.
    """
    lines = send_logs.parse_send_logs(read_table(spark, data_dir, "worker_files"))
    area = F.when(F.col("is_event"), "events").otherwise("quarantine")
    stored = Store(spark, store_dir).replace(
        "send_log", lines.withColumn("area", area).drop("is_event"), ("area",)
    )
    return stored.filter(F.col("area") == "events").select(send_logs.EVENT_COLUMNS)
