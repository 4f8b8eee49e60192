"""Tests for incremental updates to live tables: late data corrections and idempotent micro-batch retries."""

from datetime import timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from porchlight.session import session_settings
from porchlight.sources.keyed import KeyedTable
from porchlight.sources.schemas import TABLE_SCHEMAS
from porchlight.streaming.alerts import track_error_rates, track_sustained_breaches
from porchlight.streaming.live import STATE_SETTINGS, LiveTable
from porchlight.streaming.messages import (
    track_delivery_status,
    track_unconfirmed_messages,
)
from porchlight.streaming.progress import track_send_events, track_send_progress
from porchlight.streaming.replay import replay
from porchlight.streaming.targeting import track_audience, track_passing_scores
from tests.support import (
    DEFAULT_PROFILE,
    RUN_DATE,
    DEFAULT_SEARCH,
    make_arrow_table,
    at,
    collect_rows,
    table,
    collect_values,
)


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a function that writes input rows, restarts the query from its checkpoint and reads the output table."""
    input_dir = tmp_path / "inbox"
    file_counter = count()
    input_dir.mkdir()

    def process_batch(table_name, track, *rows):
        pq.write_table(
            make_arrow_table(table_name, rows),
            input_dir / f"{next(file_counter)}.parquet",
        )
        live_table = track(
            spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(str(input_dir)),
            store,
        )
        with session_settings(spark, {"spark.sql.codegen.fallback": "false"}):
            live_table.catch_up(state_partitions=2)
        return live_table.read()

    return process_batch


def make_callback_event(message_id, status, time, renter_id=None):
    id_fields = {"message_id": message_id, "campaign_id": "c", "renter_id": renter_id}
    return id_fields | {"status": status, "occurred_at": at(f"04-25 {time}")}


def call(batch_id, attempt, status_code, time="05:00", lane=0):
    run_fields = {
        "campaign_id": "c",
        "run_date": RUN_DATE,
        "dag_run_id": "run",
        "attempted_at": at(f"04-25 {time}"),
    }
    return run_fields | {
        "lane": lane,
        "batch_id": batch_id,
        "attempt": attempt,
        "status_code": status_code,
    }


@pytest.mark.parametrize(
    ("files", "column", "is_copied"),
    [(1, "run_date", True), (12, "run_date", False), (12, "lane", False)],
)
def test_replay_runs_in_micro_batches_and_copies_input_only_when_requested(
    spark, tmp_path, files, column, is_copied
):
    partition_dir = tmp_path / "send_attempts.parquet" / f"run_date={RUN_DATE}"
    partition_dir.mkdir(parents=True)
    for file_index in range(files):
        attempts = make_arrow_table(
            "send_attempts",
            (call(batch_id, 0, 200) for batch_id in range(file_index, 24, files)),
        )
        pq.write_table(
            attempts.drop_columns("run_date"), partition_dir / f"{file_index}.parquet"
        )
    counts, copied_flags = [], []

    def upsert_batch(target_table, updates_df, micro_batch):
        counts.extend(collect_values(target_table.upsert(updates_df), "count"))

    def track_attempt_counts(attempts_df, store):
        copied_flags.append((store.root / "send_attempts").exists())
        return LiveTable(
            store, "calls", [column], attempts_df.groupBy(column).count(), upsert_batch
        )

    replayed_df = replay(
        spark,
        str(tmp_path),
        "send_attempts",
        track_attempt_counts,
        [column],
        in_place=not is_copied,
    )
    assert collect_rows(replayed_df) == [(call(0, 0, 200)[column], 24)]
    assert (counts, copied_flags) == ([8, 16, 24], [is_copied])


def test_searches_are_counted_exactly_once_after_post_write_crash(
    spark, feed, monkeypatch
):
    profiles_df = table(
        spark, "renter_profiles", [{"renter_id": "r"} | DEFAULT_PROFILE]
    )
    static_inputs = {
        "profiles": profiles_df,
        "suppressions": table(spark, "suppression_list", []),
        "run_date": RUN_DATE,
    }
    process_batch = partial(
        feed, "renter_activity", partial(track_audience, **static_inputs)
    )
    search = {"renter_id": "r"} | DEFAULT_SEARCH
    original_merge_if_due = KeyedTable._merge_if_due
    assert process_batch(search, search).isEmpty()

    monkeypatch.setattr(KeyedTable, "_merge_if_due", lambda self, versions: 1 / 0)
    with pytest.raises(StreamingQueryException):
        process_batch(search)
    monkeypatch.setattr(KeyedTable, "_merge_if_due", original_merge_if_due)
    assert collect_rows(process_batch(search), "renter_id", "search_count") == [
        ("r", 4)
    ]
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_micro_batch_merged_before_crash_is_not_reapplied(feed, monkeypatch):
    process_batch = partial(feed, "send_attempts", track_send_events)
    process_batch(call(1, 0, 429))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "_merge_if_due", lambda self, versions: 1 / 0)
        process_batch(call(1, 0, 429), call(1, 1, 429))
    counts_df = process_batch(call(1, 1, 429), call(2, 0, 429)).filter(
        "event = 'rate_limited'"
    )
    assert collect_rows(counts_df, "campaign_id", "events", "batches") == [
        (None, 3, 2),
        ("c", 3, 2),
    ]


def test_newer_failing_score_removes_renter_and_stale_passing_score_is_ignored(
    spark, feed
):
    config_df = table(
        spark,
        "campaign_config",
        [{"campaign_id": "c", "model_version": "v", "score_threshold": 0.5}],
    )

    def process_score(time, probability):
        score = {
            "renter_id": "r",
            "model_version": "v",
            "predicted_conversion_probability": probability,
        }
        track = partial(track_passing_scores, config=config_df)
        return collect_values(
            feed(
                "renter_send_scores", track, score | {"scored_at": at(f"04-25 {time}")}
            ),
            "probability",
        )

    assert [
        process_score("02:00", 0.5),
        process_score("04:00", float("nan")),
        process_score("03:00", 0.9),
    ] == [[0.5], [], []]


def test_max_lateness_drops_scores_for_expired_days(spark, feed):
    config_df = table(
        spark,
        "campaign_config",
        [{"campaign_id": "c", "model_version": "v", "score_threshold": 0.5}],
    )
    process_batch = partial(
        feed,
        "renter_send_scores",
        partial(track_passing_scores, config=config_df, max_lateness="1 day"),
    )
    score = {
        "renter_id": "r",
        "model_version": "v",
        "predicted_conversion_probability": 0.9,
    }
    process_batch(score | {"scored_at": at("04-25 05:00")})
    passing_df = process_batch(
        score | {"scored_at": at("04-23 23:59")},
        score | {"scored_at": at("04-24 00:00")},
    )
    assert [
        score_date.day for score_date in collect_values(passing_df, "score_date")
    ] == [24, 25]


def test_delivery_status_follows_event_time(feed):
    process_batch = partial(feed, "provider_deliveries", track_delivery_status)
    columns = ("status", "callbacks", "renter_id")
    assert collect_rows(
        process_batch(make_callback_event("m", "failed", "05:01")), *columns
    ) == [("failed", 1, None)]
    late_events = [
        make_callback_event("m", "accepted", "05:00"),
        make_callback_event("m", "failed", "05:01", renter_id="r"),
    ]
    assert collect_rows(process_batch(*late_events), *columns) == [("failed", 2, "r")]
    assert collect_rows(
        process_batch(make_callback_event("m", "delivered", "05:01")), *columns
    ) == [("delivered", 3, "r")]


def test_opt_out_updates_message_after_state_eviction(feed):
    process_batch = partial(
        feed,
        "provider_deliveries",
        partial(track_delivery_status, max_lateness="1 day"),
    )
    delivered_event = make_callback_event("m", "delivered", "05:01", renter_id="r")
    process_batch(
        make_callback_event("m", "accepted", "05:00"), delivered_event, delivered_event
    )
    process_batch(
        make_callback_event("other", "accepted", "05:00") | {"occurred_at": at("05-10")}
    )
    messages_df = process_batch(
        delivered_event,
        make_callback_event("m", "unsubscribed", "05:00")
        | {"occurred_at": at("05-11")},
    )
    assert collect_rows(messages_df)[0] == (
        "m",
        "c",
        "r",
        "unsubscribed",
        at("04-25 05:00"),
        at("05-11"),
        3,
    )


def test_message_becomes_overdue_as_event_time_advances_and_clears_on_late_callback_within_deadline(
    feed,
):
    process_batch = partial(feed, "provider_deliveries", track_unconfirmed_messages)
    assert process_batch(
        make_callback_event("m", "accepted", "05:00"),
        make_callback_event("other", "delivered", "06:00"),
    ).isEmpty()
    assert collect_values(
        process_batch(make_callback_event("other", "complained", "06:00:01")),
        "message_id",
    ) == ["m"]
    assert process_batch(make_callback_event("m", "delivered", "06:00")).isEmpty()
    assert collect_values(
        process_batch(make_callback_event("m", "accepted", "04:59")), "settled_at"
    ) == [at("04-25 06:00")]


def test_progress_uses_latest_attempt_per_batch(feed):
    process_batch = partial(feed, "send_attempts", track_send_progress)
    columns = (
        "lane",
        "accepted_batches",
        "failed_batches",
        "open_batches",
        "failure_streak",
        "breaker_due",
    )
    initial_attempts = [
        call(1, 0, 400),
        call(2, 0, 503, lane=7),
        call(3, 4, 503),
        call(4, 4, None),
    ]
    assert collect_rows(process_batch(*initial_attempts), *columns) == [
        (0, 0, 3, 0, 3, True),
        (7, 0, 0, 1, 0, False),
    ]
    assert collect_rows(process_batch(call(2, 1, 200), call(3, 0, 503)), *columns) == [
        (0, 1, 3, 0, 2, False)
    ]


def test_max_lateness_drops_progress_updates_for_expired_runs(feed):
    process_batch = partial(
        feed, "send_attempts", partial(track_send_progress, max_lateness="2 days")
    )
    next_week = {"run_date": RUN_DATE + timedelta(days=7)}
    process_batch(call(1, 0, 503), call(2, 0, 503) | next_week)
    progress_df = process_batch(call(1, 1, 200), call(2, 1, 200) | next_week)
    assert [
        row[1:]
        for row in collect_rows(
            progress_df, "run_date", "accepted_batches", "open_batches"
        )
    ] == [(0, 1), (1, 0)]


def test_late_sample_within_threshold_retracts_alert(feed):
    def make_sample(offset_seconds, value):
        labels = {"host": "h", "worker_pool": "campaign", "metric": "system.cpu.user"}
        return labels | {
            "sampled_at": at("04-25 05:00") + timedelta(seconds=offset_seconds),
            "value": value,
        }

    process_batch = partial(feed, "worker_metrics", track_sustained_breaches)
    assert process_batch(
        *(make_sample(offset_seconds, 90.0) for offset_seconds in (0, 30, 60, 180, 299))
    ).isEmpty()
    alerts_df = process_batch(make_sample(0, 90.0), make_sample(120, 99.0))
    assert collect_rows(alerts_df, "window_start", "samples", "worst_value") == [
        (at("04-25 05:00"), 6, 99.0)
    ]
    assert process_batch(make_sample(150, 85.0)).isEmpty()


@pytest.mark.parametrize(
    ("max_lateness", "expected"), [(None, (21, 2, "P1")), ("1 hour", (20, 1, None))]
)
def test_error_rates_include_late_attempts_unless_max_lateness_is_exceeded(
    feed, max_lateness, expected
):
    def process_batch(*attempts):
        rates_df = feed(
            "send_attempts",
            partial(track_error_rates, max_lateness=max_lateness),
            *attempts,
        )
        first_window_df = rates_df.filter(
            "rule = '5xx' AND window_start = TIMESTAMP_NTZ '2024-04-25 05:00:00'"
        )
        return collect_rows(first_window_df, "responses", "hits", "severity")

    attempts_at_threshold = [
        call(0, 0, 503),
        call(20, 0, None),
        *(call(batch_id, 0, 200) for batch_id in range(1, 20)),
    ]
    assert process_batch(*attempts_at_threshold, call(90, 0, 200, "09:00")) == [
        (20, 1, None)
    ]
    assert process_batch(call(0, 0, 503), call(0, 1, 503, "05:09:59")) == [expected]
