"""Campaign conversion and reach metrics."""

from pyspark.sql import DataFrame, SparkSession

from porchlight.operators import contact_history
from porchlight.sources.tables import read_table, read_tables


def send_conversions(
    spark: SparkSession, data_dir: str, *, window_days: int = 7
) -> DataFrame:
    """Report the applications and leases attributed to each campaign day.

    Uses last-touch attribution: only the renter's last message in the ``window_days`` before a conversion is credited.
    """
    ledger, activity = read_tables(spark, data_dir, "sent_ledger", "renter_activity")
    return contact_history.send_conversions(ledger, activity, window_days)


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, *, precision: int = 14
) -> DataFrame:
    """Estimate the number of distinct renters reached per campaign and week.

    Distinct counts are not additive, so totals across campaigns, weeks or both are separate rows, with null in
    those columns. The default precision gives a relative error of about 0.8%.
    """
    return contact_history.approx_campaign_reach(
        read_table(spark, data_dir, "sent_ledger"), precision
    )
