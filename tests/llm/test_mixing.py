from collections import Counter

import pytest
from pyspark.sql import functions as F

from porchlight.llm.mixing import ANY, MixtureConfig, mix_sources
from porchlight.sources.tables import create_parameter_df
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "doc_id long, domain string, lang string, source string, size long"
AVAILABLE_TOKENS = {
    ("web", "en", "a"): 10_000,
    ("web", "en", "b"): 100,
    ("web", "de", "a"): 1000,
    ("books", "en", "c"): 200,
    ("books", None, "c"): 100,
    ("news", "en", "d"): 1000,
    ("spam", "en", "e"): 5000,
}
RECIPE = MixtureConfig(
    {("web",): 2, ("spam",): 0, (ANY, "en"): 3}, total_tokens=4200, max_epochs=2
)


def run_mix_sources(spark, rows, config, **options):
    docs = with_conflicting_columns(create_parameter_df(spark, rows, SCHEMA))
    return mix_sources(docs, config, tokens=F.col("size"), **options)


def test_reallocates_shortfall_to_siblings_before_ancestors(spark):
    paths = [
        path for path, tokens in AVAILABLE_TOKENS.items() for _ in range(tokens // 10)
    ]
    mixture = run_mix_sources(
        spark, [(doc_id, *path, 10) for doc_id, path in enumerate(paths)], RECIPE
    )
    # Books supply only 600 of their 1,050 tokens; web and news cover the rest 2:1. Source b's shortfall goes only to source a.
    expected = dict(zip(AVAILABLE_TOKENS, [1600, 200, 600, 400, 200, 1200]))
    assert {
        tuple(leaf.path): leaf.budget for leaf in mixture.leaves.collect()
    } == expected
    rows = mixture.rows.collect()
    assert Counter(row[1:4] for row in rows) == {
        path: budget // 10 for path, budget in expected.items()
    }
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert Counter(row.epoch for row in rows if row.domain == "news") == {0: 100, 1: 20}
    assert {row["path"] for row in rows} == {"mine"}


def test_leaf_samples_seeded_shuffle_prefix_closest_to_budget(spark):
    rows = [(doc_id, "web", "en", "a", 1 + doc_id * 7 % 90) for doc_id in range(900)]

    def collect_sample(**settings):
        mixture = run_mix_sources(
            spark, rows, MixtureConfig(**settings), levels=["source"]
        )
        return [
            (row.doc_id, row["size"])
            for row in mixture.rows.orderBy("epoch_order").collect()
        ]

    shuffled = collect_sample(seed=1)
    prefix_length = min(
        range(len(shuffled), 0, -1),
        key=lambda count: abs(sum(size for _, size in shuffled[:count]) - 9000),
    )
    assert len(shuffled) == 900
    assert (
        collect_sample(seed=1, total_tokens=9000)
        == shuffled[:prefix_length]
        != collect_sample(seed=2, total_tokens=9000)
    )


def test_handles_edge_case_rows_and_budget_exceeding_available_tokens(spark):
    rows = [
        (None, None, None, None, 5),
        *[(1, "a", "b", "c", 10**12)] * 2,
        (2, "a", "b", "c", None),
    ]
    sampled = run_mix_sources(
        spark,
        [*rows, (3, "a", "b", "empty", 0)],
        MixtureConfig(corpus_share=9, max_epochs=2),
    ).rows.collect()
    assert Counter(row.doc_id for row in sampled) == {None: 2, 1: 4, 2: 2}


def test_rejects_invalid_mixture_configs():
    for settings in (
        {"max_epochs": 0},
        {"weights": {("a",): -1}},
        {"corpus_share": float("nan")},
    ):
        with pytest.raises(ValueError):
            MixtureConfig(**settings)
