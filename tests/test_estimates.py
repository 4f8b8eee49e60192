"""Test that sketch-based approximations and model estimates stay within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from porchlight.operators import score_quality
from porchlight.plans.audits.results import approx_campaign_reach
from porchlight.plans.monitoring.provider import approx_latency_percentiles
from porchlight.plans.scoring.evaluation import (
    approx_score_percentiles,
    conversion_model_scores,
)
from porchlight.sources.schemas import CONVERSION_EVENTS, TABLE_SCHEMAS
from porchlight.sources.tables import create_parameter_df
from tests.support import (
    at,
    collect_rows,
    read_stored_rows,
    collect_values,
    write_tables,
)

SCORED_AT = datetime(2024, 4, 12)


def assert_rank_errors(result, groups: dict, quantiles: list[float]) -> None:
    rows = collect_rows(result)
    assert len(rows) == len(groups)
    for *key, count, estimates in ((*row[:3], list(row[3:])) for row in rows):
        values = sorted(groups[tuple(key)])
        assert (
            count == len(values)
            and values[0] <= estimates[0]
            and estimates == sorted(estimates)
        )
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            assert bisect_left(values, estimate) / count <= quantile + 0.01
            assert bisect_right(values, estimate) / count >= quantile - 0.01


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(scores) - positives)
    )


def test_approx_latency_percentiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for call in {
        (row["batch_id"], row["attempt"]): row
        for row in read_stored_rows(data_dir, "send_attempts")
    }.values():
        if call["latency_ms"] is not None and 0 <= call["latency_ms"] < float("inf"):
            for key in (
                (call["campaign_id"], None),
                (None, call["run_date"]),
                (None, None),
            ):
                groups[key].append(call["latency_ms"])
    assert_rank_errors(
        approx_latency_percentiles(spark, data_dir), groups, [0.5, 0.95, 0.99]
    )


def test_approx_score_percentiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for _, score, model, scored_at in (
        row.values() for row in read_stored_rows(data_dir, "renter_send_scores")
    ):
        if None not in (score, model, scored_at) and 0 <= score <= 1:
            for day in (scored_at.date(), None):
                groups[model, day].append(score)
    assert_rank_errors(approx_score_percentiles(spark, data_dir), groups, [0.5, 0.95])


def test_approx_campaign_reach_is_close_to_exact_distinct_count(spark, data_dir):
    groups = defaultdict(list)
    for campaign_id, day, renter_id in (
        row.values() for row in read_stored_rows(data_dir, "sent_ledger")
    ):
        for key in product(
            [campaign_id, None], [day - timedelta(days=day.weekday()), None]
        ):
            groups[key].append(renter_id)
    rows = collect_rows(approx_campaign_reach(spark, data_dir))
    assert len(rows) == len(groups)
    for campaign_id, week, sends, reach in rows:
        renter_ids = groups[campaign_id, week]
        assert sends == len(renter_ids) and 1 <= reach <= sends
        assert reach == pytest.approx(len(set(renter_ids)), rel=0.05, abs=2)


def test_calibration_matches_pool_adjacent_violators_algorithm(spark):
    rng = random.Random(3)
    examples = [
        (model, p, rng.random() < p / 2)
        for model in "ab"
        for p in (rng.random() for _ in range(600))
    ]
    schema = "model_version string, probability double, converted boolean"
    calibration = score_quality.calibrate_scores(
        create_parameter_df(spark, [*examples, ("a", 1.0, False)], schema)
    )

    for model in "ab":
        bands = [row[2:] for row in collect_rows(calibration) if row[0] == model]
        pools = []
        for count, conversions, _ in bands:
            pools.append(np.array([count, conversions, 1]))
            while (
                len(pools) > 1
                and pools[-2][1] * pools[-1][0] > pools[-1][1] * pools[-2][0]
            ):
                pools.append(pools.pop() + pools.pop())
        expected = [
            conversions / count
            for count, conversions, band_count in pools
            for _ in range(band_count)
        ]
        assert [value for _, _, value in bands] == pytest.approx(expected)
    assert max(collect_values(calibration, "band")) == 99


def test_model_scores_each_renter_once(spark, data_dir):
    scores = conversion_model_scores(spark, data_dir)
    renter_ids = {
        row["renter_id"] for row in read_stored_rows(data_dir, "renter_profiles")
    } - {None}
    assert scores.schema == TABLE_SCHEMAS["renter_send_scores"]
    assert collect_values(scores, "renter_id") == sorted(renter_ids)
    assert all(
        0 <= score <= 1 and rest == ["learned-1", SCORED_AT]
        for _, score, *rest in collect_rows(scores)
    )


def test_model_predicts_holdout_period_without_data_leakage(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    activity = read_stored_rows(data_dir, "renter_activity")
    train = [
        row
        for row in activity
        if row["event_timestamp"] and row["event_timestamp"] < SCORED_AT
    ]
    holdout = [
        row
        for row in activity
        if row["event_timestamp"] and row["event_timestamp"] >= SCORED_AT
    ]

    def predict_scores(input_dir: str) -> pd.Series:
        return pd.Series(
            {
                row[0]: row[1]
                for row in collect_rows(conversion_model_scores(spark, input_dir))
            }
        )

    scores = predict_scores(data_dir)
    converted_ids = {
        row["renter_id"] for row in holdout if row["event_type"] in CONVERSION_EVENTS
    }
    labels = scores.index.to_series().isin(converted_ids)
    event_counts = (
        pd.Series([row["renter_id"] for row in train])
        .value_counts()
        .reindex(scores.index, fill_value=0)
    )
    assert (
        area_under_curve(scores, labels)
        >= area_under_curve(event_counts, labels) - 0.02
    )
    assert 0.7 <= scores.mean() / labels.mean() <= 1.4

    train_dir = write_tables(
        tmp_path,
        renter_activity=train,
        renter_profiles=read_stored_rows(data_dir, "renter_profiles"),
    )
    assert predict_scores(train_dir).to_dict() == scores.to_dict()


def test_model_scores_are_zero_without_historical_conversions(spark, tmp_path):
    activity = [
        {"renter_id": "r1", "event_type": "search", "event_timestamp": at("03-01")}
    ]
    profiles = [{"renter_id": "r1"}, {"renter_id": "r2"}]
    data_dir = write_tables(
        tmp_path, renter_activity=activity, renter_profiles=profiles
    )
    assert collect_values(
        conversion_model_scores(spark, data_dir), "predicted_conversion_probability"
    ) == [0, 0]
