"""Tests for the query plan properties that the jobs rely on to scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.delivery.dispatch import Dispatch
from porchlight.delivery.options import build_dry_run_options
from porchlight.operators import skew
from porchlight.operators.audience import filter_activity_window, select_audience
from porchlight.operators.audience_history import search_count_changes
from porchlight.operators.batching import assign_batches, required_lane_count
from porchlight.operators.calls import batches_to_resend
from porchlight.plans.catalog import discover_jobs
from porchlight.session import session_settings
from porchlight.sources.activity import ActivityTable
from porchlight.sources.tables import read_audience_sources
from tests.support import RUN_DATE, DEFAULT_SEARCH, table

# Disable automatic broadcast joins so that queries are planned as if every table were large.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "10000",
}
READ_ONLY_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if re.search("audits|monitoring|scoring", job.__module__)
    and "store_dir" not in (job.__kwdefaults__ or {})
}


@pytest.fixture(autouse=True)
def large_tables(spark):
    with session_settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_audience_pushes_down_filters_and_shuffles_each_source_once(
    spark, data_root, plan_of
):
    plan = plan_of(
        select_audience(
            *read_audience_sources(spark, str(data_root / "sf0.001")), RUN_DATE
        )
    )
    pushed_filters = [
        "EqualTo(event_type,search)",
        "LessThan(event_timestamp,2024-04-25",
        "LessThan(last_login,2024-03-26",
    ]
    assert all(condition in plan for condition in pushed_filters)
    assert "utm_source" not in plan and "Python" not in plan
    assert (
        re.findall(r"Exchange (\w+\(\w+)", plan) == ["hashpartitioning(renter_id"] * 3
    )
    assert "partial_count" in plan and re.search(r"WindowGroupLimit .* Partial", plan)


def test_activity_date_partitions_are_pruned(spark, store, plan_of):
    activity = ActivityTable(store)
    activity.load(
        table(spark, "renter_activity", [{"renter_id": "r"} | DEFAULT_SEARCH]), "first"
    )

    def get_partition_filter_dates(df: DataFrame) -> set[date]:
        filters = " ".join(re.findall(r"PartitionFilters: \[(.*?)\]", plan_of(df)))
        return set(map(date.fromisoformat, re.findall(r"\d{4}-\d\d-\d\d", filters)))

    assert get_partition_filter_dates(
        filter_activity_window(activity.events(), RUN_DATE)
    ) == {date(2024, 1, 26), date(2024, 4, 24)}
    assert get_partition_filter_dates(
        search_count_changes(activity.events(), RUN_DATE)
    ) == {date(2024, 1, 25), date(2024, 4, 24)}


def test_keyed_table_pushes_down_key_filters(spark, store, plan_of):
    ledger_df = table(
        spark,
        "sent_ledger",
        [{"campaign_id": "spring", "run_date": RUN_DATE, "renter_id": "r"}],
    )
    keyed_table = store.keyed("entries", ["renter_id", "run_date"])
    keyed_table.replace(ledger_df)
    keyed_table.upsert(ledger_df)
    recent_df = keyed_table.read(matching=ledger_df.select("renter_id")).where(
        F.col("run_date") >= RUN_DATE
    )
    assert "GreaterThanOrEqual(run_date,2024-04-25)" in plan_of(recent_df)


@pytest.mark.parametrize("name", sorted(READ_ONLY_JOBS))
def test_jobs_avoid_keyless_joins_and_python_udfs(spark, data_root, plan_of, name):
    plan = plan_of(READ_ONLY_JOBS[name](spark, str(data_root / "sf0.001")))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InArrow|InPandas", plan
    )


@pytest.mark.parametrize("name", ["esp_status_metrics", "retry_yield"])
def test_retry_metrics_scan_call_log_once(spark, data_root, plan_of, name):
    plan = plan_of(READ_ONLY_JOBS[name](spark, str(data_root / "sf0.001")))
    assert (
        plan.count("FileScan"),
        plan.count("Join"),
        plan.count("Exchange hashpartitioning(batch_id"),
    ) == (1, 0, 1)


def test_merge_reads_only_affected_date_partitions(spark, store):
    entries = (
        {"campaign_id": "spring", "run_date": date(2024, 4, day), "renter_id": "r"}
        for day in (24, 25)
    )
    ledger_df = table(spark, "sent_ledger", entries)
    store.ledger.append(ledger_df)
    assert [
        f"run_date={RUN_DATE}" in path
        for path in store.ledger.absent(ledger_df, [RUN_DATE]).inputFiles()
    ] == [True]


def test_wave_reads_only_its_own_partition(spark, store, plan_of):
    base_row = {
        "campaign_id": "spring",
        "run_date": RUN_DATE,
        "lane": 0,
        "attempt": 4,
        "renter_ids": ["r"],
    }
    batches = batches_to_resend(
        table(
            spark,
            "send_attempts",
            (base_row | {"batch_id": batch_id} for batch_id in (1, 2)),
        )
    )
    staged_df = Dispatch(
        store,
        batches.withColumn("wave", F.col("batch_id")),
        [RUN_DATE],
        build_dry_run_options(),
    ).batches
    assert re.search(
        r"PartitionFilters: \[.*\(wave#\d+L = 2\)\]",
        plan_of(staged_df.where("wave = 2")),
    )


def test_skewed_join_key_is_split_between_aggregations_on_same_key(spark, plan_of):
    skewed_df = (
        spark.range(300_000, numPartitions=12)
        .withColumn("key", F.when(F.col("id") % 3 > 0, F.col("id")))
        .fillna(0)
    )
    min_ids = skewed_df.groupBy("key").agg(F.min("id").alias("smallest"))
    spreads = (
        skew.join_lookup(skewed_df, min_ids, ["key"])
        .groupBy("key")
        .agg(F.max(F.col("id") - F.col("smallest")))
    )
    result = spreads.toDF("key", "spread").where("spread > 0")
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "64",
    }
    with session_settings(spark, skew_conf):
        assert result.collect() == [(0, 299_997)]
    assert "skew=true" in plan_of(result)


def test_broadcast_applies_only_within_row_limit(spark, plan_of):
    def get_join_plan(row_count: int) -> str:
        return plan_of(
            spark.range(10).join(skew.broadcast_if_small(spark.range(row_count)), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(skew.MAX_BROADCAST_ROWS)
    assert "Broadcast" not in get_join_plan(skew.MAX_BROADCAST_ROWS + 1)


def test_large_campaign_is_batched_into_small_lanes_with_one_shuffle(spark, plan_of):
    pending_df = spark.range(200_000).select(
        F.lit("spring").alias("campaign_id"), F.hex("id").alias("renter_id")
    )
    batches = assign_batches(pending_df, {"spring": required_lane_count(200_000)})
    assert plan_of(batches).count("Exchange hashpartitioning") == 1
    lane_sizes = [
        size
        for _, size in batches.groupBy("lane")
        .agg(F.sum(F.size("recipients")))
        .collect()
    ]
    assert sum(lane_sizes) == 200_000 and max(lane_sizes) < 11_000
