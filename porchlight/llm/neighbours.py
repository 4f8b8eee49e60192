"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a bounded sample and broadcast. Its leaves are concatenated and split into equal-sized shards,
so small leaves share a task and a skewed leaf is spread over many. Queries are routed in blocks to the shards that
hold their closest leaves. The number of leaves to probe is calibrated by increasing it until a sample of the queries
reaches the target recall.

A vector is ignored if it is null or zero, has a null or non-finite component, has a null key, or does not match the
index dimension. Vectors are deduplicated by key, keeping the smallest, so duplicate rows count once.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from porchlight.llm.batches import arrow_column, indices_within_groups
from porchlight.llm.kmeans_tree import Tree, fit_tree
from porchlight.sources.folders import stage
from porchlight.sources.task_files import map_in_tasks

_MATCHES = "query_id long, vec_id long, score double, leaf int"
_QUERY_BLOCK_SIZE = 256
_MATCHES_PER_BATCH = 1 << 20
_PAIRS_PER_BATCH = 1 << 10
_MIN_LEAF_SAMPLE = 8
# Well above the floating-point difference between two summation orders of the same cosine.
_ROUNDING_MARGIN = 1e-10


@dataclass(frozen=True)
class TreeIndex:
    """The k-means tree, its vector count per node, and the staged ``cells``: one row of vectors per shard and leaf."""

    tree: Tree
    leaf_sizes: np.ndarray
    shard_rows: int
    cells: DataFrame

    @property
    def dimension(self) -> int:
        return self.tree.centres.shape[1]


@dataclass(frozen=True)
class Search:
    """A search result: the neighbours, the leaves probed per query, and the recall on the calibration queries."""

    neighbours: DataFrame
    leaf_visits: int
    recall: float


class _Block(NamedTuple):
    """Unit vectors with their ids."""

    ids: np.ndarray
    vectors: np.ndarray


def build_index(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    branching: int = 16,
    leaf_rows: int = 256,
    sample_rows: int = 50_000,
    max_shard_rows: int = 32_768,
    seed: int = 0,
) -> TreeIndex:
    """Index every valid vector of the most common dimension. At most ``sample_rows`` are collected to fit the tree.

    Leaves hold about ``leaf_rows`` vectors, provided the sample is large enough to split them that finely.
    """
    valid_df = stage(_select_valid_vectors(df, key, vector), "vectors")
    length_counts = (
        valid_df.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
    )
    dimension, count = length_counts.first() or (1, 0)
    valid_df = valid_df.filter(F.size("vector") == dimension)
    sample = _sample_vectors(valid_df, count, sample_rows, dimension, seed).vectors
    tree = fit_tree(
        sample,
        branching,
        max(_MIN_LEAF_SAMPLE, leaf_rows * len(sample) // max(count, 1)),
        seed,
    )
    tree_bc = df.sparkSession.sparkContext.broadcast(tuple(tree))

    def assign_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            yield pa.array(
                Tree(*tree_bc.value).leaves_of(_normalize_vectors(vectors, dimension))
            )

    assigned_df = stage(
        valid_df.withColumn(
            "leaf", arrow_column(assign_leaves, "int", F.col("vector"))
        ),
        "vector-leaves",
    )
    leaf_sizes = np.zeros(len(tree.centres), np.int64)
    for leaf, size in assigned_df.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = size
    shard_rows = min(
        max_shard_rows,
        count // int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1,
    )
    start, size = (
        F.lit(values)[F.col("leaf")]
        for values in (np.cumsum(leaf_sizes) - leaf_sizes, leaf_sizes)
    )
    shard = F.call_function(
        "div", start + F.pmod(F.xxhash64("id"), size), F.lit(shard_rows)
    ).alias("shard")
    cells = assigned_df.groupBy(shard, "leaf").agg(
        F.sort_array(F.collect_list(F.struct("id", "vector"))).alias("members")
    )
    cells = cells.select(
        "shard",
        "leaf",
        F.col("members.id").alias("ids"),
        F.col("members.vector").alias("vectors"),
    )
    return TreeIndex(tree, leaf_sizes, shard_rows, stage(cells, "vector-cells"))


def search(
    index: TreeIndex,
    queries: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    target_recall: float = 0.96,
    calibration_queries: int = 256,
    seed: int = 0,
) -> Search:
    """Find the ``k`` nearest vectors for each valid query, excluding the vector with the same key.

    The columns are ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact cosine similarity in double
    precision. Ties go to the smaller id. A query gets fewer than ``k`` results only if the index is too small, and an
    empty index returns no rows. At most ``calibration_queries`` are collected and compared with every vector.
    """
    valid_df = stage(
        _select_valid_vectors(queries, key, vector).filter(
            F.size("vector") == index.dimension
        ),
        "queries",
    )
    sample = _sample_vectors(
        valid_df, valid_df.count(), calibration_queries, index.dimension, seed
    )
    num_probes, recall = _calibrate(index, sample, k, target_recall)
    return Search(
        _select_top_k(_search_leaves(index, valid_df, num_probes, k), k).drop("leaf"),
        num_probes,
        recall,
    )


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    valid_df = vectors_df.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _sample_vectors(
    df: DataFrame, count: int, max_rows: int, dimension: int, seed: int
) -> _Block:
    uniform_hash = F.xxhash64(F.lit(seed), "id") / 2.0**64 + 0.5
    sample = (
        df.filter(uniform_hash * count <= 2 * max_rows)
        .orderBy(uniform_hash, "id")
        .limit(max_rows)
        .toArrow()
    )
    return _Block(
        sample["id"].to_numpy(),
        _normalize_vectors(sample["vector"].combine_chunks(), dimension),
    )


def _normalize_vectors(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)
    # Scale first so that squaring very large or very small components does not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _calibrate(
    index: TreeIndex, sample: _Block, k: int, target_recall: float
) -> tuple[int, float]:
    """Find the sample's exact neighbours by brute force, then raise the probe count until recall meets the target."""
    sample_bc = index.cells.sparkSession.sparkContext.broadcast(tuple(sample))
    dimension = index.dimension

    def scan_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = _Block(*sample_bc.value)
        cells = _decode_blocks(batches, dimension)
        matches = (
            _search_cell(
                queries, _drop_excess_duplicates(cell, k), row["leaf"].as_py(), k
            )
            for row, cell in cells
        )
        return _partial_top_k(matches, k)

    true_leaves: dict[int, list[int]] = {
        query_id: [] for query_id in sample.ids.tolist()
    }
    for row in _select_top_k(
        map_in_tasks(index.cells, scan_cells, _MATCHES), k
    ).collect():
        true_leaves[row["query_id"]].append(row["leaf"])
    required_probes = []
    for query, leaves in zip(sample.vectors, true_leaves.values()):
        probe_order = list(_route(index.tree, index.leaf_sizes, query))
        required_probes += [probe_order.index(leaf) + 1 for leaf in leaves]
    # Only non-empty leaves are probed, so k + 1 probes cover at least k vectors other than the query itself.
    num_probes = k + 1
    while (
        recall := (
            float(np.mean(np.array(required_probes) <= num_probes))
            if required_probes
            else 1.0
        )
    ) < min(target_recall, 1.0):
        num_probes = math.ceil(num_probes * 1.05)
    return num_probes, recall


def _route(tree: Tree, leaf_sizes: np.ndarray, query: np.ndarray) -> Iterator[int]:
    return (leaf for leaf in tree.best_bins(query) if leaf_sizes[leaf])


def _search_leaves(
    index: TreeIndex, queries: DataFrame, num_probes: int, k: int
) -> DataFrame:
    """Search each shard with a stream of query blocks. The shard's cells sort first and are held in memory."""
    dimension = index.dimension

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, cells = None, {}
        for row, block in _decode_blocks(batches, dimension):
            if row["shard"].as_py() != shard:
                shard, cells = row["shard"].as_py(), {}
            if row["leaf"].is_valid:
                cells[row["leaf"].as_py()] = _drop_excess_duplicates(block, k)
            for leaf, indices in row["visitors"].as_py() or ():
                if leaf in cells:
                    yield _search_cell(
                        _Block(block.ids[indices], block.vectors[indices]),
                        cells[leaf],
                        leaf,
                        k,
                    )

    combined_df = _build_query_blocks(index, queries, num_probes).unionByName(
        index.cells, allowMissingColumns=True
    )
    sorted_df = combined_df.repartition("shard").sortWithinPartitions(
        "shard", F.asc_nulls_last("leaf")
    )
    return map_in_tasks(
        sorted_df,
        lambda batches: _partial_top_k(search_partition(batches), k),
        _MATCHES,
    )


def _build_query_blocks(
    index: TreeIndex, queries: DataFrame, num_probes: int
) -> DataFrame:
    """Group queries into blocks per ``shard``. ``visitors`` maps each leaf to the indices of the queries probing it."""
    index_bc = queries.sparkSession.sparkContext.broadcast(
        (tuple(index.tree), index.leaf_sizes)
    )
    dimension = index.dimension
    shard_rows = index.shard_rows

    def route_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tree = Tree(*index_bc.value[0])
        sizes = index_bc.value[1]
        ends = np.cumsum(sizes)
        shard_ranges = list(
            zip(
                ((ends - sizes) // shard_rows).tolist(),
                ((ends - 1) // shard_rows).tolist(),
            )
        )
        routes: dict[tuple[int, int], dict[int, list[int]]] = {}
        for query_index, query in enumerate(
            _normalize_vectors(block["vector"], dimension)
        ):
            for leaf in islice(_route(tree, sizes, query), num_probes):
                routes.setdefault(shard_ranges[leaf], {}).setdefault(leaf, []).append(
                    query_index
                )
        for (first, last), by_leaf in routes.items():
            selected = np.unique(np.concatenate(list(by_leaf.values())))
            ids, vectors = (
                pa.ListArray.from_arrays([0, len(selected)], column)
                for column in block.take(selected).columns
            )
            entries = [
                (leaf, np.searchsorted(selected, indices).tolist())
                for leaf, indices in by_leaf.items()
            ]
            probe_map = pa.array([entries], pa.map_(pa.int32(), pa.list_(pa.int16())))
            yield pa.record_batch(
                dict(
                    first=[first],
                    last=[last],
                    ids=ids,
                    vectors=vectors,
                    visitors=probe_map,
                )
            )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BLOCK_SIZE):
                yield from route_block(batch.slice(start, _QUERY_BLOCK_SIZE))

    vector_type = queries.schema["vector"].dataType.simpleString()
    schema = f"first long, last long, ids array<long>, vectors array<{vector_type}>, visitors map<int, array<short>>"
    blocks = map_in_tasks(queries, route_batches, schema)
    return blocks.withColumn("shard", F.explode(F.sequence("first", "last"))).drop(
        "first", "last"
    )


def _decode_blocks(
    batches: Iterator[pa.RecordBatch], dimension: int
) -> Iterator[tuple[pa.StructScalar, _Block]]:
    for batch in batches:
        for row in batch.to_struct_array():
            yield row, _Block(
                row["ids"].values.to_numpy(),
                _normalize_vectors(row["vectors"].values, dimension),
            )


def _drop_excess_duplicates(cell: _Block, k: int) -> _Block:
    """Keep the first ``k`` copies of a vector plus one for a self-match. Ties go to smaller ids, so no others rank."""
    as_bytes = cell.vectors.view(f"V{cell.vectors[0].nbytes}").ravel()
    _, groups, sizes = np.unique(as_bytes, return_inverse=True, return_counts=True)
    keep_indices = np.sort(
        np.argsort(groups, kind="stable")[indices_within_groups(sizes) <= k]
    )
    return _Block(cell.ids[keep_indices], cell.vectors[keep_indices])


def _search_cell(queries: _Block, cell: _Block, leaf: int, k: int) -> pa.RecordBatch:
    """Return each query's top ``k`` matches in one cell. The cell's ids must be in ascending order."""
    rows, columns = _find_candidate_pairs(queries, cell, k)
    scores = np.empty(len(rows))
    for start in range(0, len(rows), _PAIRS_PER_BATCH):
        pairs = slice(start, start + _PAIRS_PER_BATCH)
        # Unlike a matrix product, einsum rounds the same way at every position, so identical vectors tie exactly.
        scores[pairs] = np.einsum(
            "pd,pd->p", queries.vectors[rows[pairs]], cell.vectors[columns[pairs]]
        ).clip(-1, 1)
    top_k = np.lexsort((-scores, rows))[indices_within_groups(np.bincount(rows)) < k]
    matches = (
        queries.ids[rows[top_k]],
        cell.ids[columns[top_k]],
        scores[top_k],
        np.full(len(top_k), leaf, np.int32),
    )
    return pa.record_batch(list(matches), ["query_id", "vec_id", "score", "leaf"])


def _find_candidate_pairs(
    queries: _Block, cell: _Block, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs in each query's top ``k``, within a rounding margin, using one fast matrix product."""
    approx_scores = queries.vectors @ cell.vectors.T
    is_self_match = queries.ids[:, None] == cell.ids
    approx_scores[is_self_match] = -np.inf
    kth = max(len(cell.ids) - k, 0)
    threshold = np.partition(approx_scores, kth, axis=1)[:, [kth]] - _ROUNDING_MARGIN
    return np.divmod(
        np.flatnonzero((approx_scores >= threshold) & ~is_self_match), len(cell.ids)
    )


def _partial_top_k(
    matches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Reduce a task's matches to the top ``k`` per query before the shuffle, one bounded buffer at a time."""

    def take_top_k(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sort_keys = [
            ("query_id", "ascending"),
            ("score", "descending"),
            ("vec_id", "ascending"),
        ]
        table = pa.Table.from_batches(buffer).sort_by(sort_keys)
        _, sizes = np.unique(table["query_id"].to_numpy(), return_counts=True)
        return table.filter(indices_within_groups(sizes) < k).to_batches()

    buffer, count = [], 0
    for batch in matches:
        buffer.append(batch)
        count += len(batch) + 1
        if count >= _MATCHES_PER_BATCH:
            yield from take_top_k(buffer)
            buffer, count = [], 0
    if buffer:
        yield from take_top_k(buffer)


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
    ).filter(F.col("rank") <= k)
