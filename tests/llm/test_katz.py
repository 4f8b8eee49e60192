import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from porchlight.llm.katz import (
    KatzModel,
    good_turing_discounts,
    score_texts,
    train_katz,
)
from porchlight.llm.queries import document_probabilities
from porchlight.sources.tables import create_parameter_df
from tests.llm.corpus import collect_in_id_order, numbered


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def ngrams(text, order):
    padded = ["start"] * (order - 1) + tokens(text)
    return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]


def build_reference_katz(texts, max_order):
    """Return a function that computes P(last token | context) directly from the Katz backoff definition."""
    counts_by_context = defaultdict(dict)
    discounts = {}
    for order in range(1, max_order + 1):
        counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
        discounts[order] = good_turing_discounts(Counter(counts.values()), 5)
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    @cache
    def estimate_distribution(context):
        factors = discounts[len(context) + 1]
        observed = counts_by_context[context]
        discounted = {
            token: count * factors[min(count, len(factors) - 1)]
            for token, count in observed.items()
        }
        total = sum(observed.values()) + (discounted == observed)
        lower_order_mass = (
            sum(probability((*context[1:], token)) for token in observed)
            if context
            else 0
        )
        return {token: count / total for token, count in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / (1 - lower_order_mass)

    def probability(ngram):
        if not ngram:
            return 1.0
        observed_probs, backoff = estimate_distribution(ngram[:-1])
        return observed_probs.get(ngram[-1]) or backoff * probability(ngram[1:])

    return probability


def generate_zipf_texts(count, seed):
    rng = random.Random(seed)
    return [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(25)))
        for _ in range(count)
    ]


def test_total_discount_equals_singleton_mass():
    count_of_counts = {1: 2000, 2: 450, 3: 190, 4: 100, 5: 65, 6: 45}
    factors = good_turing_discounts(count_of_counts, 5)
    assert len(factors) == 7 and all(0 < factor <= 1 for factor in factors)
    assert sum(
        (1 - factors[count]) * count * count_of_counts[count]
        for count in count_of_counts
    ) == pytest.approx(2000)
    assert (
        good_turing_discounts({}, 5)
        == good_turing_discounts({1: 1, 2: 5, 3: 9}, 5)
        == [1.0, 0.5, 1.0]
    )


def test_trigram_scores_match_reference_and_probabilities_sum_to_one(spark, tmp_path):
    train_texts = [
        *generate_zipf_texts(400, seed=1),
        None,
        "",
        *["always the same"] * 9,
    ]
    probability = build_reference_katz(train_texts, 3)
    vocabulary = {token for text in train_texts for token in tokens(text)} | {
        b"unknown"
    }
    for context in [
        ("start", "start"),
        (b"w1", b"w1"),
        (b"always", b"the"),
        (b"new", b"w2"),
        (b"w1", b"new"),
    ]:
        assert sum(
            probability((*context, token)) for token in vocabulary
        ) == pytest.approx(1, abs=1e-12)

    train_katz(numbered(spark, train_texts), order=3, path=str(tmp_path))
    texts = [
        *generate_zipf_texts(100, seed=2),
        None,
        "",
        "ALWAYS\tthe new É",
        "w1 w2 " * 50_000,
    ]
    scores = score_texts(numbered(spark, texts), KatzModel.load(spark, str(tmp_path)))
    expected = [
        sum(math.log10(probability(ngram)) for ngram in ngrams(text, 3))
        for text in texts
    ]
    assert collect_in_id_order(scores, "score") == pytest.approx(expected, rel=1e-9)


def test_handles_empty_inputs_and_null_or_duplicate_keys(spark):
    model = train_katz(numbered(spark, []))
    docs = create_parameter_df(
        spark, [(None, "a b"), (1, None), (1, None)], "doc_id long, text string"
    )
    scores = Counter(map(tuple, score_texts(docs, model).collect()))
    assert scores == {(None, 3, 0, 0.0, 0.0): 1, (1, 1, 0, 0.0, 0.0): 2}
    assert score_texts(numbered(spark, []), model).collect() == []


def test_job_beats_unigram_baseline_on_held_out_sample_data(
    spark, sample_dir, sample_docs
):
    train_texts = [
        doc["text"]
        for doc in sample_docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 5 != 1
    ]
    counts = Counter(token for text in train_texts for token in tokens(text))
    probability = build_reference_katz(train_texts, 2)
    train_tokens = counts.total()
    rows = document_probabilities(spark, sample_dir).collect()
    assert len(rows) == len(sample_docs)
    for row in rows:
        text = sample_docs[row.doc_id]["text"]
        token_counts = [counts[token] for token in tokens(text)]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            sum(map(bool, token_counts)),
            train_tokens,
        )
        baseline = sum(
            math.log10((count + 0.5) / (train_tokens + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        assert row.base_score == pytest.approx(baseline)
        assert row.score == pytest.approx(
            sum(math.log10(probability(ngram)) for ngram in ngrams(text, 2))
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
