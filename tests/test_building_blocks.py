"""Test the skew-resistant operators against naive single-task reference implementations."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from porchlight.functions.times import MICROSECOND, period_start
from porchlight.operators.components import find_connected_components
from porchlight.operators.intervals import aggregate_over_intervals
from porchlight.operators.percentiles import (
    interpolated_percentile,
    nearest_rank_percentile,
    with_ranks,
)
from porchlight.operators.provider_health import breaker_trips, judged_batches
from porchlight.operators.skew import join_lookup, running
from porchlight.plans.sql import load_statement
from porchlight.sources.tables import create_parameter_df, read_table
from tests.support import (
    RUN_DATE,
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_rows,
    write_tables,
)


def test_running_sums_and_maxima_accumulate_across_blocks(spark):
    rng = random.Random(1)
    series = {
        key: [(t, rng.randint(-9, 9)) for t in sorted(rng.sample(range(-99, 99), 40))]
        for key in "ab"
    }
    df = create_parameter_df(
        spark,
        ((key, *point) for key in series for point in series[key]),
        "key string, t int, v int",
    )
    value = F.col("v")
    result = running(
        df,
        ["key"],
        ["t"],
        F.floor(F.col("t") / 7),
        sums={"sum": value},
        maxima={"max": value},
    )

    expected = []
    for key, points in series.items():
        times, values = zip(*points)
        expected += [
            (key, *row, sum(values))
            for row in zip(times, accumulate(values), accumulate(values, max))
        ]
    assert collect_rows(result, "key", "t", "sum", "max", "sum_total") == expected


def test_percentiles_are_exact_across_signs_and_magnitudes(spark):
    rng = random.Random(2)
    groups = {
        "spread": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(200)
        ]
        + [0.0, 5e-324, -5e-324],
        "close": [1 + rng.randrange(50) * 1e-4 for _ in range(300)],
        "twenty": [float(i) for i in range(20)],
        None: [7.0],
    }
    counts = Counter(
        (name, value) for name, values in groups.items() for value in [*values, None]
    )
    histogram = create_parameter_df(
        spark,
        [(*key, n) for key, n in counts.items()],
        "name string, value double, n int",
    )
    result = (
        with_ranks(histogram, ["name"], "value", "n")
        .groupBy("name")
        .agg(
            *(interpolated_percentile("value", pct) for pct in (0, 50, 95, 100)),
            nearest_rank_percentile("value", 95),
        )
    )
    expected = (
        (
            name,
            *np.percentile(values, [0, 50, 95, 100]),
            sorted(values)[math.ceil(len(values) * 95 / 100) - 1],
        )
        for name, values in groups.items()
    )
    assert_same_rows(collect_rows(result), expected)


def test_interval_aggregation_matches_naive_range_join(spark):
    rng = random.Random(5)
    times = [at("04-25 05:00") + timedelta(seconds=20 * step) for step in range(70)]
    samples = [
        (key, time, n, n)
        for key in "ab"
        for time in rng.sample(times, 45)
        for n in [rng.randint(-99, 99)]
    ]
    intervals = [
        (key, start, end)
        for key in "abc"
        for start in [*times, None]
        for end in [*times, None]
    ]
    result = aggregate_over_intervals(
        create_parameter_df(
            spark,
            intervals,
            "key string, started_at timestamp_ntz, ended_at timestamp_ntz",
        ),
        create_parameter_df(
            spark,
            samples,
            "key string, sampled_at timestamp_ntz, total bigint, peak bigint",
        ),
        ["key"],
        [F.sum("total").alias("total"), F.max("peak").alias("peak")],
    )

    def get_interval_values(key, start, end):
        return [
            n
            for sample_key, time, n, _ in samples
            if sample_key == key and start and end and start <= time < end
        ]

    assert collect_rows(result) == [
        (*row, sum(values), max(values))
        for row in intervals
        if (values := get_interval_values(*row))
    ]


def test_interval_aggregation_handles_hot_key_with_ten_billion_pairs(spark):
    def offset_timestamp(microseconds):
        return period_start(F.col("id") + microseconds, MICROSECOND)

    df = spark.range(150_000).withColumn("key", F.lit("busy"))
    intervals = df.withColumns(
        {"started_at": offset_timestamp(0), "ended_at": offset_timestamp(150_000)}
    )
    samples = df.select(
        "key", offset_timestamp(0).alias("sampled_at"), F.lit(1).alias("readings")
    )
    result = aggregate_over_intervals(
        intervals, samples, ["key"], [F.sum("readings").alias("readings")]
    )
    assert result.filter("readings = 150000 - id").count() == 150_000


def test_interval_aggregation_prunes_unmatchable_intervals_and_buckets_before_join(
    spark, monkeypatch
):
    join_input_counts = []

    def spy_on_join(df, lookup, join_key):
        join_input_counts.append((df.count(), lookup.count()))
        return join_lookup(df, lookup, join_key)

    def at_minute(offset):
        return at("04-25 05:00") + timedelta(minutes=offset)

    monkeypatch.setattr("porchlight.operators.intervals.join_lookup", spy_on_join)
    intervals = [
        ("a", at_minute(start), at_minute(end))
        for start, end in [(-9, 0), (8, 12), (63, 70), (64, 70)]
    ]
    result = aggregate_over_intervals(
        create_parameter_df(
            spark,
            intervals,
            "key string, started_at timestamp_ntz, ended_at timestamp_ntz",
        ),
        create_parameter_df(
            spark,
            (("a", at_minute(n), n) for n in range(64)),
            "key string, sampled_at timestamp_ntz, n bigint",
        ),
        ["key"],
        [F.sum("n").alias("n")],
    )
    assert collect_rows(result, "n") == [(8 + 9 + 10 + 11,), (63,)]
    # Eight buckets fall within an interval: five with one sample, two with two and one with four.
    (interval_count, _), (_, bucket_count) = join_input_counts
    assert (interval_count, bucket_count) == (2, 8)


def test_connected_components_of_long_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000), 1000)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *zip(range(1000, 1500), range(1001, 1501)),
    ]
    edges += [(2500, leaf) for leaf in range(2000, 2500)]
    edges += [tuple(rng.sample(range(3000, 3600), 2)) for _ in range(350)]

    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    edges_df = create_parameter_df(
        spark, ((max(edge), min(edge)) for edge in edges), "node int, parent int"
    )
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert collect_rows(find_connected_components(edges_df)) == expected


@pytest.mark.parametrize("stretch_batches", [1, 7, 50])
def test_breaker_trips_are_independent_of_chunk_size(spark, tmp_path, stretch_batches):
    rng = random.Random(4)
    run = {
        "campaign_id": "spring",
        "run_date": RUN_DATE,
        "dag_run_id": "run",
        "attempted_at": at("04-25"),
    }
    attempts = []
    for batch_id in rng.sample(range(-2000, 2000), 2400):
        lane = rng.randrange(40)
        status_code = rng.choice([400, 400, 503]) if rng.random() < lane / 50 else 200
        attempts.append(
            run
            | {
                "lane": lane,
                "batch_id": batch_id,
                "attempt": 0,
                "status_code": status_code,
            }
        )
    data_dir = write_tables(tmp_path, send_attempts=attempts)
    trips = breaker_trips(
        judged_batches(read_table(spark, data_dir, "send_attempts")),
        stretch_batches=stretch_batches,
    )
    assert_matches_sql(trips, load_statement("breaker_trips"), data_dir)
