import numpy as np
import pytest
from xxhash import xxh64_intdigest

from porchlight.llm.bit_slices import find_component_roots
from porchlight.llm.queries import simhash_groups
from porchlight.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_groups,
)
from porchlight.sources.tables import create_parameter_df
from tests.llm.corpus import collect_in_id_order, numbered, with_conflicting_columns


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius):
    """Return the lowest index in each fingerprint's connected component, using all-pairs comparison."""
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1),
        labels,
    ):
        labels = next_labels
    return labels


def generate_clustered_fingerprints(count, seed):
    """Generate distinct fingerprints by flipping a few bits of previously generated ones."""
    rng = np.random.default_rng(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(64, rng.integers(1, 7), replace=False)
        )
        fingerprints.append(fingerprints[rng.integers(len(fingerprints))] ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9])
def test_bit_sliced_comparison_matches_brute_force(radius):
    sizes = np.array([1, 63, 64, 2, 300, 65])
    fingerprints = generate_clustered_fingerprints(600, radius)[: sizes.sum()].view(
        np.uint64
    )
    starts = np.cumsum(sizes) - sizes
    expected = [
        start + reference_components(fingerprints[start : start + size], radius)
        for start, size in zip(starts, sizes)
    ]
    assert (
        find_component_roots(fingerprints, sizes, radius).tolist()
        == np.concatenate(expected).tolist()
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = generate_clustered_fingerprints(1200, seed=7)
    fingerprints_df = create_parameter_df(
        spark, zip(fingerprints.tolist()), "fingerprint long"
    )
    roots = fingerprints[reference_components(fingerprints.view(np.uint64), 3)]
    expected = {
        fingerprint: root
        for fingerprint, root in zip(fingerprints.tolist(), roots.tolist())
        if fingerprint != root
    }
    assert (
        dict(fingerprint_components(fingerprints_df, bucket_rows=8).collect())
        == expected
    )


def test_handles_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one two",
        "ONE\x0btwo",
        "É a b c",
        "é a b c",
        "a\u00a0b c d",
    ]
    texts.append("a b " * 20_000 + "c")
    groups = near_duplicate_groups(numbered(spark, texts))
    assert [
        fingerprint % 2**64
        for fingerprint in collect_in_id_order(groups, "fingerprint")
    ] == [reference_fingerprint(t) for t in texts]
    assert collect_in_id_order(groups, "component_id") == [0, 0, 0, 3, 4, 4, 6, 7, 8, 9]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b c"),
        (2, "A B C"),
        (2, "A B C"),
        (None, "a b c"),
        (None, "d e f"),
        (None, "D e f"),
        (2, None),
    ]
    docs = with_conflicting_columns(
        create_parameter_df(spark, rows, "doc_id long, text string")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        ((row.text or "").lower(), row.doc_id) for row in deduplicated_df.collect()
    ) == [
        ("", 2),
        ("a b c", 2),
        ("d e f", None),
    ]


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample_docs):
    fingerprints = [reference_fingerprint(doc["text"]) for doc in sample_docs]
    components = reference_components(np.array(fingerprints, np.uint64), 3)
    expected = [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
    assert sorted(simhash_groups(spark, sample_dir).collect()) == expected
