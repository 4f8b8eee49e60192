"""Daily campaign orchestration: build the audience, validate its size, send and report.

These are the scheduler entry points. Steps exchange data only through persisted tables, and the driver collects
just one row of counts per campaign.

A run holds the store's lease throughout. If the same campaigns and date are already running, a new trigger writes a
warning and ends as 'withdrawn', as does a stalled run that has lost its lease. Other runs wait for the lease.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce
from itertools import product, starmap

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from porchlight.delivery.options import Delivery
from porchlight.delivery.send import SendTotals, send_campaigns
from porchlight.functions.messages import notice
from porchlight.functions.times import date_range
from porchlight.operators.audience import (
    AUDIENCE_COLUMNS,
    REACTIVATION,
    AudienceRules,
    select_audience,
)
from porchlight.operators.audience_history import audiences_by_date
from porchlight.operators.gate import DEFAULT_GATE, SizeGate, gate_decisions
from porchlight.operators.reports import to_notices, to_reports, is_successful
from porchlight.operators.scores import (
    DEFAULT_WAIT_POLICY,
    ScoreWaitPolicy,
    fallback_decisions,
    filter_scores_for_run,
    latest_scores,
)
from porchlight.operators.targeting import (
    ConfidenceTier,
    passes_threshold,
    scored_candidates,
    with_tiers,
)
from porchlight.sources.lease import SupersededError
from porchlight.sources.schemas import RUN_TOTALS
from porchlight.sources.store import Store
from porchlight.sources.tables import (
    create_parameter_df,
    read_audience_sources,
    read_table,
)

# The campaign config is maintained by hand, so more rows than this indicates the wrong input table.
MAX_CAMPAIGNS = 100_000
# Each date of a backfill adds a counter per renter, so long ranges are built in several passes.
BACKFILL_DAYS_PER_PASS = 31

_GATE_SCHEMA = "campaign_id string, run_date date, audience_count bigint, historical_avg double, decision string"
_RUN_SCHEMA = (
    f"{_GATE_SCHEMA}, dag_run_id string, total_sent bigint, total_failed bigint, total_skipped bigint, "
    "elapsed_seconds double, breaker_open boolean, total_missed bigint, status string"
)
_GATED_STATUS = {"skip": "skipped", "fail": "failed"}


def run_campaign(
    data_dir: str,
    store: Store,
    campaign_id: str,
    run_date: date,
    run_id: str,
    delivery: Delivery,
    rules: AudienceRules = REACTIVATION,
    gate: SizeGate = DEFAULT_GATE,
) -> DataFrame:
    """Run one campaign end to end for a single date; see :func:`run_from_snapshots`.

    Opt-outs merged into the store apply in addition to the source suppression list. Rerunning a date overwrites
    its snapshot and sends only to renters who are not yet in the ledger.
    """

    def run() -> DataFrame:
        audience = select_audience(
            *_read_audience_sources(data_dir, store), run_date, rules
        )
        store.snapshots.save(audience, campaign_id, run_date)
        return run_from_snapshots(
            store, [campaign_id], run_date, run_id, delivery, gate
        )

    return _run_with_lease(run, store, [campaign_id], [run_date], run_id)


def run_campaign_date_range(
    data_dir: str,
    store: Store,
    campaign_id: str,
    first_date: date,
    last_date: date,
    delivery: Delivery,
    rules: AudienceRules = REACTIVATION,
    gate: SizeGate = DEFAULT_GATE,
) -> DataFrame:
    """Run one campaign sequentially over a date range. Each date's gate and send see the output of earlier dates."""
    days = date_range(first_date, last_date)

    def run() -> DataFrame:
        backfill_snapshots(data_dir, store, campaign_id, first_date, last_date, rules)
        runs = [
            run_from_snapshots(
                store, [campaign_id], day, f"scheduled__{day}", delivery, gate
            )
            for day in days
        ]
        return reduce(DataFrame.unionByName, runs)

    return _run_with_lease(run, store, [campaign_id], days, f"scheduled__{first_date}")


def run_scored_campaigns(
    data_dir: str,
    store: Store,
    run_date: date,
    run_id: str,
    delivery: Delivery,
    rules: AudienceRules = REACTIVATION,
    gate: SizeGate = DEFAULT_GATE,
    wait_policy: ScoreWaitPolicy = DEFAULT_WAIT_POLICY,
    freeze: bool = False,
    tier: ConfidenceTier | None = None,
) -> DataFrame:
    """Run all configured campaigns in one job, using the scores available at the wait policy's final check.

    Returns one row per campaign. ``mode`` is 'scored' or the fallback applied when scores are missing:
    'send_unfiltered', 'skip' or 'fail'. A failed campaign does not block the others.

    With ``freeze``, the first attempt for a date persists each campaign's mode, the scores and the gate decisions.
    Retries resume from those and the snapshots without rereading the sources. With ``tier``, a campaign with low
    score coverage is sent only to high-scoring renters.
    """
    spark = store.spark
    read_scores = partial(read_table, spark, data_dir, "renter_send_scores")

    def load_or_compute(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        return store.freeze(f"{name}/{run_date}", compute) if freeze else compute()

    def compute_decisions() -> DataFrame:
        return fallback_decisions(
            read_scores(),
            read_table(spark, data_dir, "campaign_config"),
            run_date,
            wait_policy,
        )

    def get_available_scores() -> DataFrame:
        on_time_scores = read_scores().filter(
            F.col("scored_at")
            <= wait_policy.check_time(run_date, wait_policy.max_retries)
        )
        return latest_scores(filter_scores_for_run(on_time_scores, run_date))

    def build_and_validate(decisions: DataFrame, eligible_ids: list[str]) -> DataFrame:
        config = decisions.filter(F.col("campaign_id").isin(eligible_ids))
        scores = load_or_compute("score_snapshots", get_available_scores)
        candidates = scored_candidates(
            *_read_audience_sources(data_dir, store), scores, config, run_date, rules
        )
        store.snapshots.save_all(
            _select_targeted_audiences(candidates, config, tier),
            eligible_ids,
            [run_date],
        )
        return _evaluate_gate(store, store.reports.read(), eligible_ids, run_date, gate)

    try:
        with store.lease.held(["configured", run_date]):
            decisions, eligible_ids = _notify_scoring_modes(
                store,
                load_or_compute("score_decisions", compute_decisions),
                run_date,
                run_id,
            )
            gate_rows = load_or_compute(
                "gate_decisions", partial(build_and_validate, decisions, eligible_ids)
            ).collect()
            runs = _send_and_report(store, gate_rows, run_date, run_id, delivery, gate)
    except SupersededError:
        decisions = compute_decisions()
        runs = _report_superseded_runs(
            store,
            [row.campaign_id for row in collect_campaign_configs(decisions)],
            [run_date],
            run_id,
        )

    mode = (
        F.when(F.col("ml_filtered"), "scored")
        .otherwise(F.col("decision"))
        .alias("mode")
    )
    status = F.coalesce(
        "status", F.when(F.col("mode") == "fail", "failed").otherwise("skipped")
    ).alias("status")
    runs = decisions.select("campaign_id", mode).join(runs, "campaign_id", "left")
    return runs.select("campaign_id", "mode", *RUN_TOTALS, status).fillna(0)


def run_from_snapshots(
    store: Store,
    campaign_ids: Sequence[str],
    run_date: date,
    run_id: str,
    delivery: Delivery,
    gate: SizeGate = DEFAULT_GATE,
) -> DataFrame:
    """Validate, send and report on audience snapshots. Also used to resume a run without rebuilding its audiences.

    Returns one row per campaign with gate metrics, send totals and a ``status``. 'success' means the run
    completed, even if every batch failed. A run that the gate marks 'skipped' or 'failed' sends nothing and
    writes a notice but no report. A run stopped by the circuit breaker is reported as 'failed', and one stopped
    by its deadline as 'partial' or 'missed'.
    """

    def run() -> DataFrame:
        gate_rows = _evaluate_gate(
            store, store.reports.read(), campaign_ids, run_date, gate
        ).collect()
        return _send_and_report(store, gate_rows, run_date, run_id, delivery, gate)

    return _run_with_lease(run, store, campaign_ids, [run_date], run_id)


def validate_snapshots(
    store: Store,
    reports: DataFrame,
    campaign_ids: Sequence[str],
    run_date: date,
    run_id: str,
    gate: SizeGate = DEFAULT_GATE,
) -> DataFrame:
    """Validate snapshot sizes against historical reports and write a notice for each skipped or failed campaign."""
    return _notify_gate_decisions(
        store,
        _evaluate_gate(store, reports, campaign_ids, run_date, gate).collect(),
        run_date,
        run_id,
        gate,
    )


def backfill_snapshots(
    data_dir: str,
    store: Store,
    campaign_id: str,
    first_date: date,
    last_date: date,
    rules: AudienceRules = REACTIVATION,
) -> DataFrame:
    """Build or overwrite a campaign's snapshots for a date range and return the persisted rows."""
    sources = _read_audience_sources(data_dir, store)
    days = date_range(first_date, last_date)
    for start in range(0, len(days), BACKFILL_DAYS_PER_PASS):
        chunk = days[start : start + BACKFILL_DAYS_PER_PASS]
        audiences = audiences_by_date(*sources, chunk[0], chunk[-1], rules).withColumn(
            "campaign_id", F.lit(campaign_id)
        )
        store.snapshots.save_all(
            audiences.hint("rebalance", "run_date"), [campaign_id], chunk
        )
    return store.snapshots.read([campaign_id], days)


def collect_campaign_configs(config: DataFrame) -> list[Row]:
    """Collect a one-row-per-campaign DataFrame to the driver, raising if it exceeds ``MAX_CAMPAIGNS`` rows."""
    rows = config.take(MAX_CAMPAIGNS + 1)
    if len(rows) > MAX_CAMPAIGNS:
        raise ValueError(
            f"More than {MAX_CAMPAIGNS} campaigns are configured; split them over several runs"
        )
    return rows


def _run_with_lease(
    run: Callable[[], DataFrame],
    store: Store,
    campaign_ids: Sequence[str],
    run_dates: Sequence[date],
    run_id: str,
) -> DataFrame:
    try:
        with store.lease.held([*run_dates, *campaign_ids]):
            return run()
    except SupersededError:
        return _report_superseded_runs(store, campaign_ids, run_dates, run_id)


def _report_superseded_runs(
    store: Store, campaign_ids: Sequence[str], run_dates: Sequence[date], run_id: str
) -> DataFrame:
    rows = (
        (*key, 0, None, None, run_id, *SendTotals(), "withdrawn")
        for key in product(campaign_ids, run_dates)
    )
    runs = create_parameter_df(store.spark, rows, _RUN_SCHEMA)
    store.outbox.append_beside_writer(
        to_notices(runs, notice("overlap", F.lit(True))).coalesce(1)
    )
    return runs


def _read_audience_sources(data_dir: str, store: Store) -> list[DataFrame]:
    activity, profiles, suppressions = read_audience_sources(store.spark, data_dir)
    return [activity, profiles, store.all_suppressions(suppressions)]


def _notify_scoring_modes(
    store: Store, score_decisions: DataFrame, run_date: date, run_id: str
) -> tuple[DataFrame, list[str]]:
    """Write late-score notices. Return the decisions as a small DataFrame and the ids of the campaigns to build."""
    score_decisions = score_decisions.withColumn("dag_run_id", F.lit(run_id))
    campaigns = collect_campaign_configs(score_decisions)
    decisions = create_parameter_df(store.spark, campaigns, score_decisions.schema)
    late_notice = notice("scores_late", ~F.col("ml_filtered"))
    fallback_notices = (
        notice(f"scores_{action}", F.col("decision") == action)
        for action in _GATED_STATUS
    )
    store.outbox.insert_absent(
        to_notices(decisions, late_notice, *fallback_notices),
        _matches_run(run_date, run_id),
    )
    return decisions, [
        row.campaign_id for row in campaigns if row.decision not in _GATED_STATUS
    ]


def _select_targeted_audiences(
    candidates: DataFrame, config: DataFrame, tier: ConfidenceTier | None
) -> DataFrame:
    """Return each campaign's audience with the ``tier`` and ``probability`` used to select each renter."""
    tiered = (
        with_tiers(candidates, config, tier)
        if tier
        else candidates.withColumn("tier", F.lit("full"))
    )
    is_filtered = F.col("ml_filtered")
    return tiered.filter(~is_filtered | passes_threshold()).select(
        "campaign_id",
        "run_date",
        *AUDIENCE_COLUMNS,
        F.when(is_filtered, F.col("tier")).otherwise("unfiltered").alias("tier"),
        F.when(is_filtered, F.col("probability")).alias("probability"),
    )


def _evaluate_gate(
    store: Store,
    reports: DataFrame,
    campaign_ids: Sequence[str],
    run_date: date,
    gate: SizeGate,
) -> DataFrame:
    campaign_reports = reports.filter(F.col("campaign_id").isin(list(campaign_ids)))
    return gate_decisions(
        store.snapshots.sizes(campaign_ids, [run_date]),
        campaign_reports,
        run_date,
        gate,
    )


def _notify_gate_decisions(
    store: Store, gate_rows: list[Row], run_date: date, run_id: str, gate: SizeGate
) -> DataFrame:
    decisions = create_parameter_df(store.spark, gate_rows, _GATE_SCHEMA)
    if any(row.decision != "pass" for row in gate_rows):
        empty_notice = notice("empty", F.col("decision") == "skip")
        anomaly_notice = gate.anomaly_notice(
            F.col("decision") == "fail", F.col("historical_avg")
        )
        notices = to_notices(
            decisions.withColumn("dag_run_id", F.lit(run_id)),
            empty_notice,
            anomaly_notice,
        )
        store.outbox.insert_absent(notices, _matches_run(run_date, run_id))
    return decisions


def _send_and_report(
    store: Store,
    gate_rows: list[Row],
    run_date: date,
    run_id: str,
    delivery: Delivery,
    gate: SizeGate,
) -> DataFrame:
    _notify_gate_decisions(store, gate_rows, run_date, run_id, gate)
    passed_sizes = {
        row.campaign_id: row.audience_count
        for row in gate_rows
        if row.decision == "pass"
    }
    send_totals = (
        send_campaigns(
            store, list(passed_sizes), run_date, run_id, delivery, passed_sizes
        ).totals
        if passed_sizes
        else {}
    )

    results = (
        (row, send_totals.get(row.campaign_id, SendTotals())) for row in gate_rows
    )
    rows = (
        (*row, run_id, *totals, _GATED_STATUS.get(row.decision, totals.status))
        for row, totals in results
    )
    runs = create_parameter_df(store.spark, rows, _RUN_SCHEMA)
    if passed_sizes:
        already_sent = is_successful() & (
            F.col("total_skipped") == F.col("audience_count")
        )
        conditions = {
            "completed": is_successful(),
            "already_sent": already_sent,
            "breaker_open": F.col("breaker_open"),
        }
        notices = to_notices(runs, *starmap(notice, conditions.items()))
        store.report(
            to_reports(runs.filter(F.col("decision") == "pass")),
            notices,
            _matches_run(run_date, run_id),
        )
    return runs


def _matches_run(run_date: date, run_id: str) -> Column:
    return (F.col("run_date") == run_date) & (F.col("dag_run_id") == run_id)
