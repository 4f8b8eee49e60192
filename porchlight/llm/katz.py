"""An n-gram language model with Good-Turing discounts and Katz backoff.

The method is from Katz, "Estimation of Probabilities from Sparse Data" (1987). The probability of a seen n-gram is its
discounted count divided by its context's total. An unseen one gets the next lower order's probability times the
context's backoff weight, which redistributes exactly the mass left over by discounting. The leftover unigram mass goes
to a single out-of-vocabulary class. No n-gram is pruned, and the model is never broadcast: it stays in partitioned
tables that are queried per block of text through :mod:`porchlight.llm.shards`.
"""

import json
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.llm.ngrams import (
    MAX_ORDER,
    hash_tokens,
    ngram_key_column,
    ngram_keys,
    ngrams_by_order,
    iter_text_blocks,
)
from porchlight.llm.shards import (
    KEYS_PER_SHARD,
    ask,
    split_by_shard,
    lookup_keys,
    compress_arrays,
    decode_lookup_results,
    decompress_arrays,
    write_and_clean_shuffle,
)
from porchlight.sources.folders import Folder, create_scratch_folder
from porchlight.sources.task_files import map_in_tasks

_NGRAMS = "context long, suffix long, count long, `order` int"
_CONTEXTS = "context long, total long, log_backoff double"
_SCORES = "n_tokens long, n_known long, base_score double, score double"
# Estimated bytes of text per key and order, after deduplication within a block. Only used to size the shards.
_BYTES_PER_KEY = 12


@dataclass(frozen=True)
class KatzModel:
    """A stored model. ``discounts[n - 1][c]`` scales a count ``c`` of order ``n``; the last one covers higher counts.

    ``tokens`` is the number of training tokens, and ``sizes`` is the number of distinct n-grams per order.
    """

    folder: Folder
    discounts: list[list[float]]
    tokens: int
    sizes: list[int]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        folder = Folder(spark, path)
        metadata = folder.read_text("model.json")
        if metadata is None:
            raise FileNotFoundError(f"There is no finished model in {path}")
        return cls(folder, **json.loads(metadata))

    @property
    def order(self) -> int:
        return len(self.discounts)

    def ngrams(self) -> DataFrame:
        """Read the ``context``, ``suffix`` and ``count`` of every n-gram, partitioned by ``order``."""
        return self.folder.spark.read.schema(_NGRAMS).parquet(
            (self.folder / "ngrams").path
        )

    def contexts(self) -> DataFrame:
        """Read the ``total`` and ``log_backoff`` of every ``context``, partitioned by the ``order`` of its n-grams."""
        return self.folder.spark.read.schema(_CONTEXTS).parquet(
            (self.folder / "contexts").path
        )


def train_katz(
    docs: DataFrame,
    text_col: str = "text",
    order: int = 2,
    max_discounted: int = 5,
    path: str | None = None,
) -> KatzModel:
    """Count the n-grams of all texts and write the model to ``path``, or to a scratch folder by default.

    Counts above ``max_discounted`` are considered reliable and are not discounted. A null text is treated as empty
    (only the end token), and duplicate rows are counted each time. With empty input, the model treats every token as
    unknown, with probability 1.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    spark = docs.sparkSession
    texts = docs.select(_binary_text(text_col))
    folder = (
        Folder(spark, path) if path else create_scratch_folder(spark, "language-model")
    )
    ngrams = write_and_clean_shuffle(
        folder / "ngrams", _count_ngrams(texts, order), ("order",)
    )

    frequency = F.least("count", F.lit(max_discounted + 2)).alias("frequency")
    stats = ngrams.groupBy("order", frequency).agg(
        F.count("*").alias("ngrams"), F.sum("count").alias("tokens")
    )
    stats = stats.collect()
    histograms = [
        {row.frequency: row.ngrams for row in stats if row.order == n}
        for n in range(1, order + 1)
    ]
    metadata = {
        "discounts": [
            good_turing_discounts(histogram, max_discounted) for histogram in histograms
        ],
        "tokens": sum(row.tokens for row in stats if row.order == 1),
        "sizes": [sum(histogram.values()) for histogram in histograms],
    }
    _store_contexts(ngrams, metadata["discounts"], folder / "contexts")
    folder.add_text("model.json", json.dumps(metadata))
    return KatzModel(folder, **metadata)


def good_turing_discounts(
    histogram: Mapping[int, int], max_discounted: int
) -> list[float]:
    """Compute the discount factors for counts 0, 1, 2, ... from a count-of-counts histogram.

    The last factor, 1, applies to all higher counts. Small or repetitive corpora can give factors outside (0, 1]. In
    that case the discount threshold is lowered and, if no threshold works, singleton counts are halved as a fallback.
    """
    for threshold in range(max_discounted, 1, -1):
        if not all(histogram.get(count) for count in range(1, threshold + 2)):
            continue
        correction = (threshold + 1) * histogram[threshold + 1] / histogram[1]
        ratios = [
            (count + 1) * histogram[count + 1] / (count * histogram[count])
            for count in range(1, threshold + 1)
        ]
        if all(correction < ratio <= 1 for ratio in ratios):
            return [
                1.0,
                *((ratio - correction) / (1 - correction) for ratio in ratios),
                1.0,
            ]
    return [1.0, 0.5, 1.0]


def score_texts(
    docs: DataFrame, model: KatzModel, key: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's ``key``, ``n_tokens``, ``n_known`` (seen in training) and ``score`` (log10 probability).

    ``base_score`` is a baseline score from a unigram model with add-0.5 smoothing. Texts are never truncated, and a
    null text is scored as empty. Every row is returned, even if its key is null or duplicated.
    """
    spark, order = docs.sparkSession, model.order
    texts = docs.select(F.col(key).alias("key"), _binary_text(text_col))
    key_type = texts.schema["key"].dataType.simpleString()
    shard_count = _shard_count(texts, order, sum(model.sizes))
    folder = create_scratch_folder(spark, "language-model-scores")
    blocks = map_in_tasks(
        texts,
        _encode_blocks,
        f"keys array<{key_type}>, lengths binary, words binary, tokens binary",
    )
    blocks = write_and_clean_shuffle(
        folder / "blocks", blocks.withColumn("block", F.monotonically_increasing_id())
    )

    def query_table(
        name: str, table: DataFrame, key_func: Callable[[list], np.ndarray]
    ) -> DataFrame:
        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    keys = np.sort(
                        key_func(_decode_block(batch.slice(row, 1), order)[1]),
                        axis=None,
                    )
                    distinct_keys = keys[np.append(True, keys[1:] != keys[:-1])]
                    yield ask(batch["block"][row].as_py(), distinct_keys, shard_count)

        requests = map_in_tasks(
            blocks.drop("keys"), build_requests, "block long, shard long, keys binary"
        )
        results = write_and_clean_shuffle(
            folder / name, lookup_keys(requests, table, shard_count)
        )
        return results.withColumn("table", F.lit(name))

    counts = query_table(
        "counts",
        model.ngrams().select(ngram_key_column().alias("key"), "count"),
        _ngram_keys,
    )
    contexts = query_table(
        "contexts",
        model.contexts().select("context", "total", "log_backoff"),
        _context_keys,
    )
    discounts = model.discounts
    base_total = model.tokens + 0.5 * (model.sizes[0] + 1)

    def score(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        return _score_block(block, lookup_results, discounts, base_total)

    cogrouped = blocks.groupBy("block").cogroup(counts.union(contexts).groupBy("block"))
    return cogrouped.applyInArrow(
        score, f"key {key_type}, {_SCORES}"
    ).withColumnRenamed("key", key)


def _binary_text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text")


def _shard_count(texts: DataFrame, order: int, stored_keys: int = 0) -> int:
    text_bytes = texts.agg(F.sum(F.length("text").cast("long") + 1)).first()[0] or 0
    min_shards = math.ceil(
        max(text_bytes * order / _BYTES_PER_KEY, stored_keys) / KEYS_PER_SHARD
    )
    return max(
        min_shards, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _count_ngrams(texts: DataFrame, max_order: int) -> DataFrame:
    """Count n-grams within each block of text, then merge the partial counts per shard."""
    shard_count = _shard_count(texts, max_order)

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            tokens, lengths = hash_tokens(block["text"])
            for order, ngrams in enumerate(
                ngrams_by_order(tokens, lengths, max_order), 1
            ):
                keys, *columns = _sum_ngram_counts(order, *ngrams, np.ones_like(tokens))
                shard_ids, parts = zip(*split_by_shard(keys, shard_count))
                compressed = [
                    compress_arrays(*(column[part] for column in columns))
                    for part in parts
                ]
                yield pa.record_batch(
                    {
                        "order": [order] * len(parts),
                        "shard": shard_ids,
                        "counts": compressed,
                    }
                )

    def merge_counts(parts: pa.Table) -> pa.Table:
        order = parts["order"][0].as_py()
        _, *columns = _sum_ngram_counts(
            order,
            *np.concatenate(
                [decompress_arrays(part, 3) for part in parts["counts"]], axis=1
            ),
        )
        # Sort by context for better compression.
        by_context = np.argsort(columns[0])
        ngrams = pa.table(
            [column[by_context].view(np.int64) for column in columns],
            ["context", "suffix", "count"],
        )
        return ngrams.append_column(
            "order", pa.array(np.full(len(ngrams), order, np.int32))
        )

    partial_counts = map_in_tasks(
        texts, count_per_block, "`order` long, shard long, counts binary"
    )
    return partial_counts.groupBy("order", "shard").applyInArrow(merge_counts, _NGRAMS)


def _sum_ngram_counts(
    order: int, context: np.ndarray, suffix: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the key, context, suffix and summed count of each distinct n-gram, in ascending key order."""
    keys = ngram_keys(order, context, suffix)
    by_key = np.argsort(keys)
    keys = keys[by_key]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    first_indices = by_key[starts]
    return (
        keys[starts],
        context[first_indices],
        suffix[first_indices],
        np.add.reduceat(counts[by_key], starts),
    )


def _store_contexts(
    ngrams: DataFrame, discounts: list[list[float]], folder: Folder
) -> None:
    """Write each order's context totals and backoff weights (leftover mass / lower-order mass of unseen tokens)."""
    lower_probs = None
    for order, factors in enumerate(discounts, 1):
        factor = F.lit(factors)[F.least("count", F.lit(len(factors) - 1)).cast("int")]
        current = ngrams.filter(F.col("order") == order)
        joined = (
            current.withColumn("lower", F.lit(0.0))
            if lower_probs is None
            else current.join(lower_probs, "suffix")
        )
        sums = joined.groupBy("context").agg(
            F.sum("count").alias("seen"),
            F.sum((1 - factor) * F.col("count")).alias("freed"),
            F.sum("lower").alias("lower"),
        )
        # A context with no discounted counts has no leftover mass. A pseudocount avoids zero probabilities after it.
        pseudocount = (F.col("freed") == 0).cast("long")
        total = F.col("seen") + pseudocount
        unseen_mass = F.greatest(1 - F.col("lower"), F.lit(math.ulp(1.0)))
        log_backoff = F.log10((F.col("freed") + pseudocount) / total / unseen_mass)
        contexts = sums.select(
            "context", total.alias("total"), log_backoff.alias("log_backoff")
        )
        contexts = write_and_clean_shuffle(folder / f"order={order}", contexts)
        # Unigrams have only the empty context, so that table is safe to broadcast.
        with_totals = current.join(
            F.broadcast(contexts) if order == 1 else contexts, "context"
        )
        probability = factor * F.col("count") / F.col("total")
        lower_probs = with_totals.select(
            ngram_key_column().alias("suffix"), probability.alias("lower")
        )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block of texts as one row of keys, text lengths, vocabulary and token indices."""
    for block in iter_text_blocks(batches):
        tokens, lengths = hash_tokens(block["text"])
        encoded = pa.array(tokens).dictionary_encode()
        arrays = {
            "lengths": lengths,
            "words": encoded.dictionary,
            "tokens": encoded.indices,
        }
        compressed = {
            name: [compress_arrays(np.asarray(values).astype(np.uint64))]
            for name, values in arrays.items()
        }
        keys = pa.ListArray.from_arrays([0, len(block)], block["key"].combine_chunks())
        yield pa.record_batch({"keys": keys} | compressed)


def _decode_block(
    block: pa.Table | pa.RecordBatch, order: int
) -> tuple[np.ndarray, list]:
    """Decode a block into its text lengths and its n-grams by order."""
    lengths, words, tokens = (
        decompress_arrays(block[name][0])[0] for name in ("lengths", "words", "tokens")
    )
    lengths = lengths.view(np.int64)
    return lengths, list(ngrams_by_order(words[tokens.view(np.int64)], lengths, order))


def _ngram_keys(ngrams: list) -> np.ndarray:
    return np.stack([ngram_keys(order, *pair) for order, pair in enumerate(ngrams, 1)])


def _context_keys(ngrams: list) -> np.ndarray:
    return np.stack([context for context, _ in ngrams])


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based dense rank, which is its index in the lookup results."""
    encoded = pa.array(keys.ravel()).dictionary_encode()
    ranks = np.empty(len(encoded.dictionary), np.int32)
    ranks[np.argsort(encoded.dictionary.to_numpy())] = np.arange(len(ranks))
    return ranks[encoded.indices.to_numpy()].reshape(keys.shape)


def _score_block(
    block: pa.Table,
    lookup_results: pa.Table,
    discounts: list[list[float]],
    base_total: float,
) -> pa.Table:
    lengths, ngrams = _decode_block(block, len(discounts))
    ngram_indices = _ranks(_ngram_keys(ngrams))
    context_indices = _ranks(_context_keys(ngrams))
    (counts,) = decode_lookup_results(
        lookup_results.filter(pc.field("table") == "counts"), 1
    ).view(np.int64)
    totals, log_backoffs = decode_lookup_results(
        lookup_results.filter(pc.field("table") == "contexts"), 2
    )

    def log_probability(order: int, positions: np.ndarray) -> np.ndarray:
        if order == 0:
            return np.zeros(len(positions))
        count = counts[ngram_indices[order - 1, positions]]
        context = context_indices[order - 1, positions]
        seen = count > 0
        result = log_backoffs.view(np.float64)[context]
        discounted_counts = (
            np.take(discounts[order - 1], count[seen], mode="clip") * count[seen]
        )
        result[seen] = np.log10(discounted_counts / totals[context[seen]])
        result[~seen] += log_probability(order - 1, positions[~seen])
        return result

    unigram_counts = counts[ngram_indices[0]]
    starts = np.cumsum(lengths) - lengths
    per_token = {
        "n_known": (unigram_counts > 0).astype(np.int64),
        "base_score": np.log10((unigram_counts + 0.5) / base_total),
        "score": log_probability(len(discounts), np.arange(len(unigram_counts))),
    }
    sums = {name: np.add.reduceat(values, starts) for name, values in per_token.items()}
    return pa.table({"key": block["keys"][0].values, "n_tokens": lengths} | sums)
