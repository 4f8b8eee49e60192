"""Tests for source validation and stored tables, including repeated, failed and empty writes."""

from datetime import timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from porchlight.operators.audience import count_searches, filter_activity_window
from porchlight.sources.activity import ActivityTable
from porchlight.sources.folders import Folder, create_scratch_folder
from porchlight.sources.keyed import KeyedTable
from porchlight.sources.profiles import CurrentProfiles
from porchlight.sources.search_counts import SearchCounts
from porchlight.sources.store import Store
from porchlight.sources.tables import (
    SchemaError,
    create_parameter_df,
    read_table,
    read_table_or_empty,
)
from tests.awkward_data import CAMPAIGNS, generate_edge_case_tables
from tests.support import (
    RUN_DATE,
    make_arrow_table,
    at,
    collect_rows,
    table,
    collect_values,
)

PREVIOUS_RUN_DATE = RUN_DATE - timedelta(days=1)


def entries(spark, *renter_ids, campaign_id="spring"):
    rows = (
        {"campaign_id": campaign_id, "run_date": RUN_DATE, "renter_id": renter_id}
        for renter_id in renter_ids
    )
    return table(spark, "sent_ledger", rows)


def members(spark, *renter_ids):
    return create_parameter_df(
        spark,
        ((renter_id, 3) for renter_id in renter_ids),
        "renter_id string, search_count bigint",
    )


def failing(spark):
    """Return a ledger DataFrame that raises an error in one task when evaluated."""
    renter_id = F.when(F.col("id") < 7, F.col("id").cast("string")).otherwise(
        F.raise_error("disk on fire")
    )
    literal_columns = {"campaign_id": F.lit("spring"), "run_date": F.lit(RUN_DATE)}
    return (
        spark.range(8, numPartitions=4)
        .select(renter_id.alias("renter_id"))
        .withColumns(literal_columns)
    )


class TestSources:
    def test_missing_or_mistyped_column_raises_schema_error(self, spark, tmp_path):
        profiles = make_arrow_table("renter_profiles", [{}]).drop_columns(
            ["dnd_until", "sms_consent"]
        )
        pq.write_table(
            profiles.append_column("sms_consent", [["yes"]]),
            tmp_path / "renter_profiles.parquet",
        )
        with pytest.raises(
            SchemaError,
            match="sms_consent is string, not boolean; dnd_until is missing",
        ):
            read_table(spark, str(tmp_path), "renter_profiles")

    def test_reads_tz_aware_timestamps_as_utc_and_drops_extra_columns(
        self, spark, tmp_path
    ):
        utc_timestamp = at("03-10 02:30").replace(tzinfo=timezone.utc)
        rows = [
            {
                "note": "",
                "renter_id": "r",
                "suppression_reason": "bounced",
                "suppressed_at": utc_timestamp,
            }
        ]
        pq.write_table(
            pa.Table.from_pylist(rows), tmp_path / "suppression_list.parquet"
        )
        assert collect_rows(read_table(spark, str(tmp_path), "suppression_list")) == [
            ("r", "bounced", at("03-10 02:30"))
        ]

    def test_missing_ledger_is_empty_but_corrupt_ledger_raises(self, spark, tmp_path):
        assert read_table_or_empty(spark, str(tmp_path), "sent_ledger").isEmpty()
        # Deliberately not Parquet.
        (tmp_path / "sent_ledger.parquet").write_text("damaged")
        with pytest.raises(Exception, match="(?i)parquet"):
            read_table_or_empty(spark, str(tmp_path), "sent_ledger").count()

    def test_scratch_folders_are_unique_and_under_checkpoint_dir(self, spark):
        first = create_scratch_folder(spark, "test")
        second = create_scratch_folder(spark, "test")
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert first.path.startswith(checkpoint_dir) and first.path != second.path

    def test_scratch_folder_requires_checkpoint_dir_on_cluster(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            create_scratch_folder(
                SimpleNamespace(conf={}, sparkContext=context), "test"
            )


class TestLedger:
    def test_record_deduplicates_entries_and_preserves_other_campaigns(
        self, spark, store
    ):
        assert store.ledger.already_sent(["spring"], RUN_DATE).isEmpty()
        store.ledger.record(entries(spark))
        store.ledger.record(entries(spark, "r9", campaign_id="autumn"))
        assert store.ledger.already_sent(["spring"], RUN_DATE).isEmpty()

        store.ledger.record(entries(spark, "r1", "r2", "r2"))
        store.ledger.record(entries(spark, "r2", "R2"), [RUN_DATE])
        expected = [
            ("autumn", "r9"),
            ("spring", "R2"),
            ("spring", "r1"),
            ("spring", "r2"),
        ]
        assert collect_rows(store.ledger.read(), "campaign_id", "renter_id") == expected

    def test_failed_write_preserves_existing_entries(self, spark, store):
        store.ledger.record(entries(spark, "r1"))
        with pytest.raises(Exception, match="disk on fire"):
            store.ledger.record(failing(spark))
        assert collect_values(store.ledger.read(), "renter_id") == ["r1"]

    def test_reads_before_and_after_write_are_isolated_in_same_plan(self, spark, store):
        store.ledger.record(entries(spark, "r1"))
        before_df = store.ledger.already_sent(["spring"], RUN_DATE)
        store.ledger.record(entries(spark, "r2"))
        after_df = store.ledger.already_sent(["spring"], RUN_DATE)
        assert collect_values(before_df.union(after_df), "renter_id") == [
            "r1",
            "r1",
            "r2",
        ]

    @pytest.mark.parametrize(
        "damaged", [f"run_date={RUN_DATE}/part-x.parquet", "entries.json"]
    )
    def test_corrupt_store_raises_instead_of_reading_as_empty(
        self, spark, store, damaged
    ):
        store.ledger.record(entries(spark, "r1"))
        # Deliberately not Parquet.
        (Path(store.ledger.folder.path) / damaged).write_text("damaged")
        with pytest.raises(Exception, match="(?i)parquet|other than run date folders"):
            store.ledger.already_sent(["spring"], RUN_DATE).count()


class TestSnapshots:
    def test_save_overwrites_only_target_snapshot_even_when_empty(self, spark, store):
        for campaign_id, run_date in [
            ("spring", PREVIOUS_RUN_DATE),
            ("spring", RUN_DATE),
            ("autumn", PREVIOUS_RUN_DATE),
            ("autumn", RUN_DATE),
        ]:
            store.snapshots.save(members(spark, "r1", "r2"), campaign_id, run_date)
        store.snapshots.save(members(spark), "spring", PREVIOUS_RUN_DATE)
        store.snapshots.save(members(spark, "r3"), "autumn", RUN_DATE)
        assert collect_rows(
            store.snapshots.sizes(["spring", "autumn"], [PREVIOUS_RUN_DATE, RUN_DATE])
        ) == [
            ("autumn", PREVIOUS_RUN_DATE, 2, 6),
            ("autumn", RUN_DATE, 1, 3),
            ("spring", PREVIOUS_RUN_DATE, 0, 0),
            ("spring", RUN_DATE, 2, 6),
        ]

    def test_edge_case_campaign_ids_round_trip(self, spark, store):
        campaign_ids = [*CAMPAIGNS, "7", "2024-01-01", "a%20b", "NULL"]
        rows = [
            (campaign_id, RUN_DATE, f"renter of {campaign_id}")
            for campaign_id in campaign_ids
        ]
        audiences_df = create_parameter_df(
            spark, rows, "campaign_id string, run_date date, renter_id string"
        )
        store.snapshots.save_all(audiences_df, campaign_ids, [RUN_DATE])
        assert collect_rows(store.snapshots.read(campaign_ids, [RUN_DATE])) == sorted(
            rows
        )
        assert collect_values(
            store.snapshots.read(["007"], [RUN_DATE]), "renter_id"
        ) == ["renter of 007"]

    def test_failed_save_preserves_existing_snapshot(self, spark, store):
        store.snapshots.save(members(spark, "r1"), "spring", RUN_DATE)
        with pytest.raises(Exception, match="disk on fire"):
            store.snapshots.save(failing(spark), "spring", RUN_DATE)
        assert collect_values(
            store.snapshots.read(["spring"], [RUN_DATE]), "renter_id"
        ) == ["r1"]
        assert collect_values(
            store.snapshots.save(members(spark, "r2"), "spring", RUN_DATE), "renter_id"
        ) == ["r2"]


def test_keyed_table_matches_reference_dict_across_compactions(spark, store):
    keyed_table, expected = KeyedTable(store.root / "keyed", ["key"], max_changes=2), {}
    steps = [
        {"a": 1, "b": 2},
        {"a": None, "c": 3},
        {"a": 4, "d": None},
        {},
        {"b": None, "c": 5},
        {"b": 6},
    ]
    for step, changes in enumerate(steps):
        keyed_table.upsert(
            create_parameter_df(spark, changes.items(), "key string, n int"),
            keep=F.col("n") > 0,
            step=step,
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert (dict(collect_rows(keyed_table.read())), keyed_table.progress()) == (
            expected,
            {"step": step},
        )


def test_upsert_skips_version_listing_unless_hint_is_invalid(spark, store, monkeypatch):
    keyed_table = store.keyed("table", ["id"])
    df = spark.range(3)
    keyed_table.upsert(df)
    with monkeypatch.context() as patch:
        patch.setattr(
            Folder, "names", lambda folder: pytest.fail(f"{folder} was listed")
        )
        keyed_table.upsert(df, keep=F.col("id") > 0)
        assert collect_values(keyed_table.read(), "id") == [1, 2]
    for hint in ("", "[1]", "[9]"):
        (store.root / "table").put_text("_NEWEST", hint)
        assert collect_values(keyed_table.read(), "id") == [1, 2]


def test_small_changes_are_compacted_without_rewriting_large_keyed_table(spark, store):
    keyed_table = KeyedTable(store.root / "keyed", ["id"], max_changes=2)
    keyed_table.replace(spark.range(50_000))
    base_files = set(keyed_table.read().inputFiles())
    for deleted_id in range(4):
        keyed_table.upsert(
            spark.range(deleted_id, deleted_id + 1, numPartitions=1), keep=F.lit(False)
        )

    files = set(keyed_table.read().inputFiles())
    assert base_files < files and len({Path(file).parent for file in files}) == 2
    assert keyed_table.read().agg(F.min("id"), F.count("*")).first() == (4, 49_996)


def test_activity_loads_are_idempotent_and_preserve_clustering(spark, store):
    rows = generate_edge_case_tables(seed=2)["renter_activity"][:150]
    activity = ActivityTable(store)
    loads = [("first", rows[:100]), ("late", rows[50:]), ("late", rows[50:])]
    applied = [
        activity.load(table(spark, "renter_activity", batch), load_id)
        for load_id, batch in loads
    ]

    loaded_df = table(spark, "renter_activity", rows[:100] + rows[50:])
    is_valid = F.col("renter_id").isNotNull() & F.col("event_timestamp").isNotNull()
    assert applied == [True, True, False]
    assert collect_rows(activity.events().drop("event_date")) == collect_rows(
        loaded_df.filter(is_valid)
    )
    assert collect_rows(activity.quarantine()) == collect_rows(
        loaded_df.filter(~is_valid)
    )
    searches_df = filter_activity_window(activity.events(), RUN_DATE)
    assert collect_rows(searches_df) == collect_rows(
        filter_activity_window(loaded_df, RUN_DATE)
    )
    for path in Path(store.root.path).glob("**/area=events/**/*.parquet"):
        sort_keys = [
            (row["event_type"] or "", row["renter_id"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_current_profiles_are_independent_of_load_order_and_batching(
    spark, store, tmp_path
):
    rows = generate_edge_case_tables(seed=2)["renter_profiles"]
    full_load = CurrentProfiles(store)
    incremental_load = CurrentProfiles(Store(spark, str(tmp_path / "other")))
    full_load.upsert(table(spark, "renter_profiles", rows))
    for batch in (rows[400:], rows[:200], rows[200:400], rows[400:]):
        incremental_load.upsert(table(spark, "renter_profiles", batch))

    assert collect_rows(incremental_load.read()) == collect_rows(full_load.read())
    assert collect_values(full_load.read(), "renter_id") == sorted(
        {row["renter_id"] for row in rows} - {None}
    )
    assert (
        collect_rows(incremental_load.quarantine.read())
        == collect_rows(full_load.quarantine.read())
        != []
    )


def test_incremental_search_counts_match_full_recompute(spark, store):
    search_times = {
        "leaves": ["01-25"],
        "enters": ["04-24", "04-25"],
        "stays": ["01-24", "02-01", "04-23", "04-24"],
    }
    rows = (
        {"renter_id": r, "event_type": "search", "event_timestamp": at(t)}
        for r in search_times
        for t in search_times[r]
    )
    activity_df = table(spark, "renter_activity", rows)
    counts = SearchCounts(store)
    with pytest.raises(LookupError):
        counts.advance(activity_df, RUN_DATE)

    counts.rebuild(activity_df, RUN_DATE - timedelta(days=2))
    for run_date in (RUN_DATE, RUN_DATE, PREVIOUS_RUN_DATE):
        counts.advance(activity_df, run_date)
    assert counts.run_date == RUN_DATE
    assert collect_rows(counts.read()) == [("enters", 1, False), ("stays", 3, True)]
    recomputed_df = count_searches(
        filter_activity_window(activity_df, RUN_DATE), min_count=1
    )
    assert collect_rows(counts.read().drop("qualifies")) == collect_rows(recomputed_df)
