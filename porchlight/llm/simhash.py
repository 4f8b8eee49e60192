"""Near-duplicate detection using 64-bit SimHash fingerprints of word shingles.

Two fingerprints within Hamming distance ``r`` match on at least one of any ``r + 1`` disjoint bands of bits, so only
fingerprints that share a band need to be compared. Oversized buckets are split recursively in the same way, on the
bits that vary within them. This bounds the bucket size without losing any matches. :mod:`porchlight.llm.bit_slices`
then compares the members of each bucket and produces at most one edge per member.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from porchlight.llm.batches import arrow_column, slice_by_size
from porchlight.llm.bit_slices import find_component_roots
from porchlight.operators.components import find_connected_components
from porchlight.operators.skew import broadcast_if_small, first_per_key, join_lookup
from porchlight.sources.folders import stage
from porchlight.sources.task_files import map_in_tasks

HASH_SEED = 42
_CHUNK_SIZE = 1 << 15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash as a signed long. A bit is set if it is set in the XXH64 of more than half the shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count once per occurrence. A
    text with fewer than ``shingle_words`` words is a single shingle. Null texts and texts with no words hash to 0.
    """

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [
                    _compute_simhash(data.as_py() or b"", shingle_words)
                    for data in texts
                ],
                pa.int64(),
            )

    return arrow_column(compute_fingerprints, "long", text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
    bucket_rows: int = 4096,
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id``, the smallest key in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Texts are never truncated; null and
    empty texts share fingerprint 0 and are matched like any other. All rows are returned, including duplicates.
    ``component_id`` is null only if every key in the group is null. ``bucket_rows`` does not affect the result.
    """
    hashed = docs.select(
        F.col(key_col).alias("key"),
        simhash(F.col(text_col), shingle_words).alias("fingerprint"),
    )
    hashed = stage(hashed, "simhash")
    distinct = stage(
        hashed.groupBy("fingerprint").agg(F.min("key").alias("first_key")),
        "simhash-distinct",
    )
    roots = fingerprint_components(distinct.select("fingerprint"), radius, bucket_rows)
    members = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_ids = members.groupBy("root").agg(
        F.min("first_key").alias("component_id")
    )
    groups = join_lookup(
        hashed, join_lookup(members, component_ids, ["root"]), ["fingerprint"]
    )
    return groups.select(F.col("key").alias(key_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest key in each group from :func:`near_duplicate_groups`.

    Null keys sort last, and ties are broken by a hash of the text. If rows tie on both, exactly one is kept.
    """
    identity = F.struct(
        F.col(key_col).isNull().alias("last"),
        F.col(key_col).alias("key"),
        F.xxhash64(text_col).alias("content"),
    )
    texts = docs.select(identity.alias("identity"), F.col(text_col).alias("text"))
    groups = near_duplicate_groups(texts, "identity", "text", shingle_words, radius)
    canonical_ids = (
        groups.filter(F.col("identity") == F.col("component_id"))
        .select("identity")
        .distinct()
    )
    # Match the staged join key's exact type so that the join needs no cast and reuses the preceding shuffle.
    keyed_docs = docs.select(
        identity.cast(canonical_ids.schema["identity"].dataType).alias("identity"),
        F.struct("*").alias("doc"),
    )
    tiebreaker = F.col("doc").dropFields(text_col).cast("string")
    return (
        first_per_key(keyed_docs, ["identity"], [tiebreaker])
        .join(canonical_ids, "identity", "left_semi")
        .select("doc.*")
    )


def fingerprint_components(
    fingerprints: DataFrame, radius: int = 3, bucket_rows: int = 4096
) -> DataFrame:
    """Map distinct ``fingerprint`` values to ``root``, the smallest in their component. Roots have no output row."""
    if radius < 0 or bucket_rows < 2**radius:
        raise ValueError(
            "The radius must not be negative, and a bucket must be able to hold 2 ** radius fingerprints"
        )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for part in slice_by_size(sizes, _CHUNK_SIZE):
                nodes = batch["members"][part].flatten().to_numpy()
                parents = nodes[
                    find_component_roots(nodes.view(np.uint64), sizes[part], radius)
                ]
                yield pa.record_batch(
                    {
                        "node": nodes[nodes != parents],
                        "parent": parents[nodes != parents],
                    }
                )

    members = F.sort_array(F.collect_list("fingerprint")).alias("members")
    buckets = (
        _assign_bounded_buckets(fingerprints, radius + 1, bucket_rows)
        .groupBy("depth", "mask", "bits")
        .agg(members)
    )
    edges = map_in_tasks(
        buckets.filter(F.size("members") > 1).select("members"),
        build_edges,
        "node long, parent long",
    )
    return find_connected_components(edges).toDF("fingerprint", "root")


def _assign_bounded_buckets(
    fingerprints: DataFrame, num_bands: int, bucket_rows: int
) -> DataFrame:
    """Assign fingerprints to buckets of at most ``bucket_rows`` rows that share the same ``bits`` under a ``mask``."""

    def explode_masks(df: DataFrame, masks: Column) -> DataFrame:
        masked = df.select("fingerprint", F.explode(masks).alias("mask"))
        return masked.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))

    initial_masks = np.array(
        [
            sum(1 << bit for bit in range(band, 64, num_bands))
            for band in range(num_bands)
        ],
        np.uint64,
    )
    members = explode_masks(fingerprints, F.lit(initial_masks.view(np.int64)))
    bounded_dfs = []
    varying = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    while True:
        depth = F.lit(len(bounded_dfs)).alias("depth")
        sizes = members.groupBy("mask", "bits").agg(F.count("*").alias("rows"), varying)
        oversized = sizes.filter(F.col("rows") > bucket_rows).select(
            "mask", "bits", _refine_masks(num_bands).alias("finer")
        )
        oversized = stage(oversized, "simhash-crowded")
        if oversized.isEmpty():
            return reduce(
                DataFrame.unionByName, bounded_dfs, members.select("*", depth)
            )
        flagged = join_lookup(
            members, broadcast_if_small(oversized), ["mask", "bits"], "left"
        )
        bounded_dfs.append(
            flagged.filter(F.col("finer").isNull()).drop("finer").select("*", depth)
        )
        members = stage(
            explode_masks(flagged, F.col("finer")).distinct(), "simhash-members"
        )


def _refine_masks(num_bands: int) -> Column:
    """Split the ``varying`` bits into ``num_bands`` disjoint bands and return ``mask`` extended by each one."""
    all_bits = F.lit((np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64))
    varying_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(F.col("varying")) != 0)

    def extend_mask(band: Column) -> Column:
        band_bits = F.filter(varying_bits, lambda _, index: index % num_bands == band)
        return F.aggregate(
            band_bits, F.col("mask"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_bands - 1)), extend_mask)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _CHUNK_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little"),
        "little",
        signed=True,
    )
