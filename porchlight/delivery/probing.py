"""Recovery for the shared circuit breaker: open, cool down, probe with a single batch, and close again.

The sender that detects the open breaker writes a marker file that halts the others, ending the dispatch. Cooldown and
probing are then coordinated here, between dispatches, so that no executor is occupied while waiting.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.delivery.dispatch import Dispatch, scan_outcomes
from porchlight.delivery.options import Delivery
from porchlight.operators.calls import ACCEPTED_OUTCOMES
from porchlight.sources.store import Store

# Batch outcomes that are eligible for retry once the provider recovers.
_UNSENT = ("exhausted", "halted", "not_attempted")


def send_with_probes(
    store: Store,
    batches: DataFrame,
    run_dates: Sequence[date],
    options: Delivery,
    num_lanes: int | None,
) -> tuple[DataFrame, bool]:
    """Send batches, resuming after each outage unless ``max_probes`` consecutive probes fail.

    Returns the outcomes of all dispatches and whether the breaker is still open. The ``resumed`` column is true for
    every dispatch after the first.
    """
    batch_id, outcome_folders = F.col("batch_id"), []

    def run_dispatch(pending: DataFrame, lane_count: int | None) -> DataFrame:
        """Run one dispatch and return its outcomes with the original batch IDs."""
        dispatch = Dispatch(store, pending, run_dates, options, renumber=True)
        outcomes = dispatch.send(lanes=lane_count)
        dispatch.close()
        outcome_folders.append(dispatch.outcomes_folder)
        return outcomes.withColumn("batch_id", batch_id - dispatch.first_batch_id)

    (unsent, is_open), probe_id, failed_probes = (
        _get_dispatch_state(run_dispatch(batches, num_lanes)),
        -1,
        0,
    )
    while (
        is_open and failed_probes < options.probing.max_probes and not unsent.isEmpty()
    ):
        options.probing.wait(options.probing.cooldown_seconds)
        # Pick probes round-robin, so that a single batch that always fails cannot keep the breaker open.
        probe_id = unsent.agg(
            F.coalesce(F.min(F.when(batch_id > probe_id, batch_id)), F.min(batch_id))
        ).first()[0]
        probe_outcome = (
            run_dispatch(unsent.filter(batch_id == probe_id), 1)
            .select("outcome")
            .first()
            .outcome
        )
        if probe_outcome not in _UNSENT:
            unsent = unsent.filter(batch_id != probe_id)
        # After the deadline, a final dispatch marks the remaining batches as missed without calling the provider.
        if probe_outcome in (*ACCEPTED_OUTCOMES, "missed"):
            (unsent, is_open), failed_probes = (
                _get_dispatch_state(run_dispatch(unsent, num_lanes)),
                0,
            )
        else:
            failed_probes += 1
    initial, resumed = (
        scan_outcomes(store, folders)
        for folders in (outcome_folders[:1], outcome_folders[1:])
    )
    return (
        initial.withColumn("resumed", F.lit(False)).union(
            resumed.withColumn("resumed", F.lit(True))
        ),
        is_open,
    )


def _get_dispatch_state(outcomes: DataFrame) -> tuple[DataFrame, bool]:
    return (
        outcomes.filter(F.col("outcome").isin(*_UNSENT)),
        not outcomes.filter("opened_breaker").isEmpty(),
    )
