"""Per-renter search counts over the sliding audience window, updated incrementally by day."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.functions.times import DAY
from porchlight.operators.audience import (
    REACTIVATION,
    AudienceRules,
    count_searches,
    filter_activity_window,
)
from porchlight.operators.audience_history import search_count_changes
from porchlight.sources.store import Store


class SearchCounts:
    """A persisted table of positive search counts as of a recorded run date.

    An incremental update reads only the day entering the window and the day leaving it. Late-arriving events for a
    day already in the window are not picked up, so call :meth:`rebuild` after loading late data.
    """

    def __init__(self, store: Store, rules: AudienceRules = REACTIVATION) -> None:
        self._table = store.keyed("search_counts", ["renter_id"])
        self._rules = rules

    @property
    def run_date(self) -> date | None:
        """The run date of the stored counts, or None before the first build."""
        return (
            date.fromisoformat(self._table.progress()["run_date"])
            if self._table.exists()
            else None
        )

    def rebuild(self, activity: DataFrame, run_date: date) -> None:
        """Recompute the counts over the full window."""
        counts = count_searches(
            filter_activity_window(activity, run_date, self._rules), min_count=1
        )
        self._table.replace(counts, run_date=run_date.isoformat())

    def advance(self, activity: DataFrame, run_date: date) -> None:
        """Advance the window one day at a time to ``run_date``. A no-op if that date has already been reached."""
        if self.run_date is None:
            raise LookupError(
                "There are no search counts to advance; rebuild them first"
            )
        while (next_date := self.run_date + DAY) <= run_date:
            updated_count = F.coalesce("search_count", F.lit(0)) + F.col("change")
            deltas = search_count_changes(activity, next_date, self._rules).join(
                self._table.read(), "renter_id", "left"
            )
            self._table.upsert(
                deltas.select("renter_id", updated_count.alias("search_count")),
                keep=F.col("search_count") > 0,
                run_date=next_date.isoformat(),
            )

    def read(self) -> DataFrame:
        """Return the stored counts, with a ``qualifies`` flag for those that meet the audience's search threshold."""
        return self._table.read().withColumn(
            "qualifies", F.col("search_count") >= self._rules.min_searches
        )
