import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from porchlight.llm.kmeans_tree import fit_tree
from porchlight.llm.neighbours import build_index, search
from porchlight.llm.queries import nearest_embeddings
from porchlight.sources.tables import create_parameter_df
from tests.llm.corpus import with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        create_parameter_df(spark, rows, "vec_id long, embedding array<double>")
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def recall_by_brute_force(rows, vectors, every):
    similarities = normalize_vectors(vectors)[::every] @ normalize_vectors(vectors).T
    assert all(
        abs(row.score - similarities[row.query_id // every, row.vec_id]) < 1e-12
        for row in rows
    )
    similarities[np.arange(len(similarities)), np.arange(0, len(vectors), every)] = -2
    ground_truth = {
        (i * every, vec_id)
        for i, top_k in enumerate(np.argsort(-similarities)[:, :5])
        for vec_id in top_k
    }
    assert len(rows) == len(ground_truth)
    return len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) / len(
        ground_truth
    )


def test_best_bin_first_visits_each_leaf_once_starting_with_assigned_leaf():
    vectors = normalize_vectors(np.random.default_rng(8).normal(size=(500, 6)))
    tree = fit_tree(vectors, branching=4, leaf_size=10, seed=0)
    leaves = tree.leaves_of(vectors)
    assert [next(tree.best_bins(vector)) for vector in vectors] == leaves.tolist()
    assert sorted(tree.best_bins(vectors[0])) == sorted(set(leaves))


def test_calibrated_recall_generalizes_with_few_leaf_visits(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=5000)] + 0.4 * rng.normal(
        size=(5000, 16)
    )
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, leaf_rows=50, sample_rows=2000, max_shard_rows=300)
    result = search(index, vectors_df.filter("vec_id % 5 = 0"), calibration_queries=100)
    assert index.cells.select(F.sum(F.size("ids"))).first()[0] == 5000
    assert (
        result.recall >= 0.96
        and result.leaf_visits < np.count_nonzero(index.leaf_sizes) / 4
    )
    assert recall_by_brute_force(result.neighbours.collect(), vectors, every=5) >= 0.9


def test_shards_identical_vectors_and_breaks_ties_by_lowest_id(spark):
    vectors_df = table(spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(600)])
    index = build_index(vectors_df, max_shard_rows=50)
    assert index.cells.select(F.max(F.size("ids"))).first()[0] < 100
    neighbours_df = search(index, vectors_df.filter("vec_id = 2")).neighbours
    assert [row.vec_id for row in neighbours_df.orderBy("rank").collect()] == [
        0,
        1,
        3,
        4,
        5,
    ]


def test_ranking_of_duplicates_and_near_ties_matches_brute_force(spark):
    rng = np.random.default_rng(10)
    originals = rng.normal(size=(12, 33))
    unique_vectors = np.concatenate(
        [originals, originals + 1e-5 * rng.normal(size=originals.shape)]
    )
    indices = rng.permutation(np.repeat(np.arange(24), [*range(1, 24), 200]))
    vectors_df = table(spark, enumerate(unique_vectors[indices].tolist()))
    neighbours_df = search(
        build_index(vectors_df),
        vectors_df,
        target_recall=1.0,
        calibration_queries=len(indices),
    ).neighbours
    similarities = (
        normalize_vectors(unique_vectors) @ normalize_vectors(unique_vectors).T
    )[np.ix_(indices, indices)]
    np.fill_diagonal(similarities, -2)
    expected = np.argsort(-similarities, kind="stable")[:, :5]
    assert [
        row.vec_id for row in sorted(neighbours_df.collect())
    ] == expected.ravel().tolist()


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_vector_rows = [
        (10, [1e200, 0.0]),
        (11, [0.0, 1e-200]),
        (12, [-1.0, 0.0]),
        (12, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = table(spark, [*enumerate(invalid_vectors), *valid_vector_rows])
    assert sorted(search(build_index(vectors_df), vectors_df).neighbours.collect()) == [
        (10, 1, 11, 0.0),
        (10, 2, 12, -1.0),
        (11, 1, 10, 0.0),
        (11, 2, 12, 0.0),
        (12, 1, 11, 0.0),
        (12, 2, 10, -1.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    index = build_index(table(spark, []))
    for queries in ([], [(1, [1.0])]):
        assert search(index, table(spark, queries)).neighbours.collect() == []


def test_job_meets_recall_target_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.1"
    vectors = np.array(
        pq.read_table(data_dir / "embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        recall_by_brute_force(
            nearest_embeddings(spark, str(data_dir)).collect(), vectors, every=50
        )
        >= 0.9
    )
