"""Boundary tests for monitoring and audit thresholds, using synthetic rows and hand-calculated expected values."""

from datetime import date, timedelta

import pytest

from porchlight.plans.catalog import discover_jobs
from tests.support import (
    DEFAULT_PROFILE,
    RUN_DATE,
    at,
    make_eligible_renters,
    report,
    collect_rows,
    collect_values,
    write_tables,
)

JOBS = discover_jobs()
RUN = {"campaign_id": "spring", "run_date": RUN_DATE, "dag_run_id": "run"}


@pytest.fixture
def job(spark, tmp_path):
    return lambda name, **tables: JOBS[name](
        spark, write_tables(tmp_path / name, **tables)
    )


def april(day: int) -> date:
    return date(2024, 4, day)


def task(ended: str, **changes) -> dict:
    times = {
        "started_at": at(f"{ended[:5]} 05:00"),
        "ended_at": at(ended),
        "run_date": at(ended).date(),
    }
    return (
        RUN
        | {"task_id": "report", "try_number": 1, "status": "success"}
        | times
        | changes
    )


def call(
    batch_id: int, attempt: int, status_code: int | None, offset_ms: int = 0, **changes
) -> dict:
    fields = {
        "batch_id": batch_id,
        "attempt": attempt,
        "status_code": status_code,
        "lane": 0,
        "batch_size": 10,
    }
    return (
        RUN
        | fields
        | {"attempted_at": at("04-25 05:00") + timedelta(milliseconds=offset_ms)}
        | changes
    )


def score(
    renter_id: str, time: str, probability: float | None, model_version: str = "v"
) -> dict:
    fields = {
        "renter_id": renter_id,
        "model_version": model_version,
        "scored_at": at(f"04-25 {time}"),
    }
    return fields | {"predicted_conversion_probability": probability}


def config(model_version: str = "v") -> dict:
    campaign = {"campaign_id": model_version, "segment": "churned_renters"}
    return campaign | {"model_version": model_version, "score_threshold": 0.5}


def test_run_alerts_fire_below_90_percent_completion_or_over_three_hours(job):
    reports = [
        report(1000, total_sent=sent, dag_run_id=str(sent)) for sent in (899, 900)
    ] + [report(0)]
    tasks = [
        task("04-25 08:00:00", dag_run_id="in time"),
        task("04-25 08:00:00.5", dag_run_id="slow"),
    ]
    alerts = job(
        "run_alerts",
        campaign_runs=reports,
        task_runs=[*tasks, task("04-25 06:00", status="failed")],
    )
    assert collect_rows(alerts, "dag_run_id", "alert", "route", "value") == [
        ("899", "low_completion", "chat", 0.899),
        ("run", "run_failed", "page", 1.0),
        ("slow", "sla_breach", "page", 10_800.5),
    ]


def test_run_metrics_deduplicate_task_tries_and_skip_zero_denominators(job):
    tries = [
        task("04-25 05:00:10"),
        task("04-25 05:00:10"),
        task("04-25 05:00:30", try_number=2),
    ]
    result = job(
        "run_metrics", task_runs=tries, campaign_runs=[report(4, total_sent=0)]
    )
    metrics = dict(collect_rows(result, "metric", "value"))
    assert (
        metrics["task_seconds:report"],
        metrics["run_seconds"],
        metrics["completion_of_audience"],
    ) == (40, 30, 0)
    assert "completion_of_tried" not in metrics


def test_task_resource_usage_handles_nulls_duplicates_and_adjacent_intervals(job):
    def sample(time, value, metric="system.cpu.user", host="h"):
        return {
            "host": host,
            "metric": metric,
            "sampled_at": time and at(f"04-25 {time}"),
            "value": value,
        }

    samples = [
        sample("05:00", 10.0),
        sample("05:00", 10.0),
        sample("05:01", 30.0),
        sample("05:02", 50.0),
    ]
    samples += [
        sample("05:03", float("nan")),
        sample("05:20", 99.0),
        sample("05:30", 7.0, "system.mem.used"),
    ]
    samples += [
        sample(None, 99.0),
        sample("05:01", 99.0, host=None),
        sample("05:01", None, "system.io.await"),
    ]
    base = task("04-25 05:02", host="h")
    tries = [
        base,
        base,
        base | {"task_id": None},
        base | {"host": None},
        base | {"ended_at": None},
    ]
    for start, end in [
        ("05:02", "05:20"),
        ("05:30", "06:00"),
        ("04:00", "05:00"),
        ("05:30", "05:00"),
    ]:
        tries.append(task(f"04-25 {end}", host="h", started_at=at(f"04-25 {start}")))
    usage = job("task_resource_usage", task_runs=tries, worker_metrics=samples)
    assert collect_rows(
        usage, "task_id", "samples", "mean_cpu", "peak_memory", "peak_io_wait"
    ) == [
        (None, 2, 20, None, None),
        ("report", 1, None, 7, None),
        ("report", 1, 50, None, None),
        ("report", 2, 20, None, None),
    ]


def test_run_finishing_exactly_at_deadline_meets_sla(job):
    end_times = ["04-20 08:00:00", "04-21 08:00:00.000001", "04-23 08:01:59"]
    misses = job(
        "sla_misses",
        task_runs=[*map(task, end_times), task("04-24 06:00", status="failed")],
    )
    assert collect_rows(misses, "run_date", "reason", "minutes_late") == [
        (april(21), "late", 0),
        (april(22), "no_run", None),
        (april(23), "late", 1),
        (april(24), "unfinished", None),
    ]


def test_audience_at_half_or_double_14_day_average_is_not_anomalous(job):
    history = [report(100, run_date=april(11)), report(9000, run_date=april(10))]
    current_runs = [report(size, run_date=RUN_DATE) for size in (49, 50, 200, 201)]
    flags = job("audience_anomalies", campaign_runs=history + current_runs).filter(
        "run_date = DATE '2024-04-25'"
    )
    assert collect_rows(flags, "audience_count", "flag") == [
        (49, "low"),
        (50, "normal"),
        (200, "normal"),
        (201, "high"),
    ]


def test_notification_average_rounds_half_to_even(job):
    audience_sizes = {"a": (2, 3, 6), "b": (3, 4, 8), "c": (3, 4, 7)}
    reports = [
        report(size, campaign_id=name)
        for name, sizes in audience_sizes.items()
        for size in sizes[:2]
    ]
    reports += [
        report(sizes[2], campaign_id=name, run_date=RUN_DATE, status="failed")
        for name, sizes in audience_sizes.items()
    ]
    messages = collect_values(
        job("render_notifications", campaign_runs=reports).filter("kind = 'anomaly'"),
        "message",
    )
    assert [message.split("avg ")[1][:3] for message in messages] == ["(2)", "(4)"]


def test_trend_weeks_end_on_sunday_and_previous_week_is_null_after_gap(job):
    reports = [
        report(size, run_date=april(day))
        for day, size in [(7, 10), (7, 10), (8, 5), (14, 10), (22, 7)]
    ]
    weekly_trend = job("campaign_trend", campaign_runs=reports)
    assert collect_rows(
        weekly_trend, "week_start", "sent", "previous_sent", "sent_change"
    ) == [
        (april(1), 10, None, None),
        (april(8), 15, 10, 0.5),
        (april(22), 7, None, None),
    ]


def test_retry_spikes_are_flagged_only_above_150_percent_of_baseline(job):
    retries = {
        ("even", 11): 2,
        ("even", 25): 3,
        ("over", 11): 2,
        ("over", 25): 4,
        ("stale", 10): 2,
        ("stale", 25): 4,
    }
    attempts = [
        call(batch_id, attempt, 503, campaign_id=name, run_date=april(day))
        for batch_id, ((name, day), count) in enumerate(retries.items())
        for attempt in range(count + 1)
    ]
    result = job("retry_spikes", send_attempts=attempts).filter(
        "run_date = DATE '2024-04-25'"
    )
    expected = [("even", 2.0, False), ("over", 2.0, True), ("stale", None, False)]
    assert collect_rows(result, "campaign_id", "baseline", "spike") == expected


def test_status_class_boundaries_and_retry_attribution_to_previous_attempt(job):
    attempts = [
        call(code, 0, code)
        for code in (199, 200, 299, 300, 428, 429, 499, 500, 599, 600)
    ]
    attempts += [
        call(0, 0, None),
        *(call(batch_id, 1, 200) for batch_id in (0, 429, 499, 500)),
        call(599, 2, 200),
    ]
    (metrics,) = collect_rows(job("esp_status_metrics", send_attempts=attempts * 2))
    assert metrics[3:] == (16, 11, 7, 1, 2, 1, 5, 5, 1, 1, 1)


def test_outage_requires_three_failures_and_50_percent_failure_rate_per_minute(job):
    counts = [(3, 3), (3, 0), (3, 4), (2, 0), (4, 0)]
    responses = [
        (minute, code)
        for minute, (failed, ok) in enumerate(counts)
        for code in [503] * failed + [200] * ok
    ]
    attempts = [
        call(batch_id, 0, code, minute * 60_000 + 59_999)
        for batch_id, (minute, code) in enumerate(responses)
    ]
    assert collect_rows(job("provider_outages", send_attempts=attempts)) == [
        (at("04-25 05:00"), at("04-25 05:02"), 9, 6, 1),
        (at("04-25 05:04"), at("04-25 05:05"), 4, 4, 1),
    ]


def test_delivery_rates_apply_status_precedence_and_exclude_negative_latency_from_median(
    job,
):
    messages = [
        {"accepted": 0, "delivered": 0, "failed": 9},
        {"accepted": 0, "delivered": 5, "complained": 9},
        {"accepted": 1, "delivered": 0},
        {"bounced": 0, "failed": 1},
        {"accepted": 0},
    ]
    callbacks = [
        RUN
        | {
            "message_id": str(i),
            "status": status,
            "occurred_at": at(f"04-25 05:00:0{second}"),
        }
        for i, message in enumerate(messages)
        for status, second in message.items()
    ]
    assert collect_rows(job("delivery_rates", provider_deliveries=callbacks))[0][
        2:
    ] == (5, 3, 1, 0, 1, 1, 0.6, 2.5)


def test_seven_day_attribution_window_includes_start_and_excludes_end(job):
    times = [
        "04-10 04:59:59.999999",
        "04-10 05:00",
        "04-17 04:59:59.999999",
        "04-17 05:00",
    ]
    events = [
        {"renter_id": time, "event_type": "lease_signed", "event_timestamp": at(time)}
        for time in times
    ]
    ledger = [
        {"campaign_id": name, "run_date": april(10), "renter_id": time}
        for time in times
        for name in (time, "z")
    ]
    conversions = job("send_conversions", renter_activity=events, sent_ledger=ledger)
    assert [
        count for _, count in collect_rows(conversions, "campaign_id", "conversions")
    ] == [0, 1, 1, 0, 0]


def test_consent_conflict_cutoffs_include_midnight(job):
    overrides = [
        {
            "last_login": at("03-25 23:59:59.999999"),
            "dnd_until": at("04-24 23:59:59.999999"),
        },
        {"last_login": at("03-26 00:00")},
        {"dnd_until": at("04-25 00:00")},
    ]
    tables = make_eligible_renters(3)
    tables["renter_profiles"] += [
        DEFAULT_PROFILE | {"renter_id": f"r{i}"} | row
        for i, row in enumerate(overrides)
    ]
    conflicts = collect_rows(
        job("consent_conflicts", **tables), "renter_id", "recent_login", "dnd_active"
    )
    assert conflicts == [("r1", True, False), ("r2", False, True)]


def test_score_threshold_is_inclusive_before_and_after_rescoring(job):
    pairs = {
        "gains": (0.49, 0.5),
        "loses": (0.5, float("nan")),
        "stays": (0.5, 0.9),
        "also gains": (None, 0.5),
    }
    scores = [
        score(name, time, value)
        for name, pair in pairs.items()
        for time, value in zip(["01:00", "02:00"], pair)
    ]
    scores.append(score("once", "01:00", 0.9))
    flips = job(
        "rescoring_flips", renter_send_scores=scores, campaign_config=[config()]
    )
    assert collect_rows(flips) == [("v", RUN_DATE, 5, 4, 2, 1)]


def test_90_percent_score_coverage_counts_as_full(job):
    by_model = {
        "nine": [0.5, *[0.49] * 8],
        "eight": [0.59, 0.6, *[0.1] * 6, float("nan")],
    }
    scores = [
        score(f"r{i}", "04:00", prob, model)
        for model, probs in by_model.items()
        for i, prob in enumerate(probs)
    ]
    tables = make_eligible_renters(10) | {
        "renter_send_scores": scores,
        "campaign_config": list(map(config, by_model)),
    }
    assert collect_rows(
        job("high_confidence_fallback", **tables),
        "campaign_id",
        "renter_id",
        "tier",
        "threshold_used",
    ) == [
        ("eight", "r1", "partial", 0.6),
        ("nine", "r0", "full", 0.5),
    ]
