"""Send lanes of any length in order, with per-lane circuit breakers, without assigning a whole lane to one task.

Whether a batch is sent depends on the responses to earlier batches, so calls within a lane must be sequential. A long
lane is therefore split into waves. Each wave runs as a separate job and passes the breaker state to the next. Once a
breaker opens, the lane's remaining waves are marked as not attempted in parallel and never reach a sender.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.delivery.dispatch import Dispatch
from porchlight.delivery.options import Delivery
from porchlight.operators.calls import ACCEPTED_OUTCOMES
from porchlight.operators.provider_health import batch_range_id
from porchlight.operators.skew import running
from porchlight.sources.store import Store

# The key omits run_date because a lane is a single sequence across run dates.
_SEQUENCE = ["campaign_id", "lane"]


def dispatch_in_waves(
    store: Store, batches: DataFrame, run_dates: Sequence[date], options: Delivery
) -> DataFrame:
    """Run one dispatch, sending ``options.batches_per_wave`` batches per lane at a time, and return its outcomes.

    The staged batches are partitioned by wave, and the ledger is updated once, at the end.
    """
    wave_size = max(options.batches_per_wave, options.breaker.window)
    numbered = running(
        batches, _SEQUENCE, ["batch_id"], batch_range_id(), sums={"place": F.lit(1)}
    )
    dispatch = Dispatch(
        store,
        numbered.withColumn("wave", F.ceil(F.col("place") / wave_size)),
        run_dates,
        options,
    )

    wave = 1
    pending = dispatch.batches.filter(F.col("wave") == 1)
    while not pending.isEmpty():
        outcomes = dispatch.send(pending, wave=wave, breaker_key=_SEQUENCE)
        wave += 1
        active_lanes = _get_active_lanes(outcomes, wave_size, options.breaker.window)
        pending = dispatch.batches.filter(F.col("wave") == wave).join(
            active_lanes, _SEQUENCE
        )

    dispatch.hold_back(
        dispatch.batches.filter(F.col("wave") > 1).join(
            dispatch.outcomes(), "batch_id", "left_anti"
        )
    )
    return dispatch.close()


def _get_active_lanes(
    outcomes: DataFrame, wave_size: int, window_size: int
) -> DataFrame:
    """Return lanes that completed a full wave with the breaker closed, with its state in ``recent_failures``."""
    batch_status = F.struct(
        "batch_id", (~F.col("outcome").isin(*ACCEPTED_OUTCOMES)).alias("failed")
    )
    failure_flags = F.sort_array(F.collect_list(batch_status))["failed"]
    return (
        outcomes.groupBy(_SEQUENCE)
        .agg(failure_flags.alias("failures"), F.bool_or("opened_breaker").alias("open"))
        .filter(~F.col("open") & (F.size("failures") == wave_size))
        .select(
            *_SEQUENCE,
            F.slice("failures", -window_size, window_size).alias("recent_failures")
        )
    )
