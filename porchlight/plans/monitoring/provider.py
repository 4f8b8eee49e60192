"""Provider monitoring: response statuses, latency, outages and delivery rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from porchlight.operators import callbacks, provider_health
from porchlight.sources.tables import read_table


def esp_status_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's provider calls by response status category.

    Retries are also counted by the response that triggered them, which distinguishes throttling from a failing or
    unreachable provider.
    """
    return provider_health.esp_status_metrics(
        read_table(spark, data_dir, "send_attempts")
    )


def batch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a latency histogram of provider calls per day and status.

    Statuses are kept separate because fast rejections would mask slow successes in an overall average.
    ``cumulative_share`` is the fraction of calls in that bucket or a faster one.
    """
    return provider_health.latency_histogram(
        read_table(spark, data_dir, "send_attempts")
    )


def approx_latency_percentiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate percentiles for the typical and tail latency of provider calls.

    Returns one row per campaign, one per run date and one overall, with null in the rolled-up columns. The rank
    error is about ``1 / accuracy``.
    """
    return provider_health.approx_latency_percentiles(
        read_table(spark, data_dir, "send_attempts"), accuracy
    )


def breaker_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the call log against two circuit breaker rules and report where each lane would have stopped.

    The 'consecutive' rule trips on three consecutive failed batches and 'rate' on ten of the last twenty.
    ``successes_after`` counts the successes that stopping would have prevented.
    """
    return provider_health.breaker_trips(
        provider_health.judged_batches(read_table(spark, data_dir, "send_attempts"))
    )


def breaker_rule_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[tuple[int, int]] = ((3, 3), (5, 5), (10, 20)),
) -> DataFrame:
    """Compare circuit breaker rules by failures avoided and successes lost on each run date.

    Each rule is a (failure threshold, window size in batches) pair. An aggressive rule avoids more failed batches, but
    also stops lanes that would have recovered. A rule has no row for dates on which it never trips.
    """
    rules_by_name = {
        f"{failures}_of_{window}": provider_health.BreakerRule(failures, window)
        for failures, window in rules
    }
    batches = provider_health.judged_batches(
        read_table(spark, data_dir, "send_attempts")
    )
    return provider_health.breaker_tradeoffs(
        provider_health.breaker_trips(batches, rules_by_name)
    )


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate of batch retries by attempt number and triggering response.

    Later attempts block a sender the longest, so a low ``success_rate`` there suggests lowering the retry limit, while
    a high ``recipients_rescued`` suggests raising it. Retries whose previous call is not in the log are excluded.
    """
    return provider_health.retry_yield(read_table(spark, data_dir, "send_attempts"))


def retry_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    history_days: int = 14,
    allowed_excess_pct: int = 50,
) -> DataFrame:
    """Compare each campaign's daily retries with its trailing average.

    Successful retries do not appear in run reports, so a ``spike`` is often the first sign of provider degradation.
    Days without calls are excluded from the average.
    """
    return provider_health.retry_spikes(
        read_table(spark, data_dir, "send_attempts"), history_days, allowed_excess_pct
    )


def provider_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    min_failures: int = 3,
    min_failed_pct: int = 50,
) -> DataFrame:
    """Detect provider outages from the calls of all campaigns.

    A minute is unhealthy if its failed calls (5xx or no response) reach both the count and percentage thresholds.
    Consecutive unhealthy minutes are merged into one outage, reported with the affected calls and campaigns.
    """
    return provider_health.provider_outages(
        read_table(spark, data_dir, "send_attempts"), min_failures, min_failed_pct
    )


def delivery_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery rates per campaign and day from the provider's callbacks.

    In a run report, 'sent' only means that the provider queued the message. Here each message is classified as
    delivered, bounced, failed or pending. The result also includes opt-outs and the exact median time to delivery.
    """
    return callbacks.delivery_rates(read_table(spark, data_dir, "provider_deliveries"))
