"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training reads every labelled text once and aggregates n-gram counts per batch and then per language. The model is one
fixed-size log-probability matrix, which is broadcast and multiplied by the sparse n-gram counts of each batch.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.llm.batches import arrow_column, to_valid_utf8, slice_by_size
from porchlight.sources.folders import stage
from porchlight.sources.task_files import map_in_tasks

UNDETERMINED = "und"
# Limit on languages times buckets. Caps the collected and broadcast matrix at 256 MB of float32 values.
MAX_MODEL_CELLS = 1 << 26
# Sentinel bucket that holds each language's document count alongside its n-gram counts.
_TEXTS_BUCKET = -1
_WINDOW_CHARS = 1 << 17
_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Features:
    """Feature hashing settings: all n-grams of 1 to ``longest`` characters go into ``2 ** bucket_bits`` buckets."""

    longest: int = 4
    bucket_bits: int = 18


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``log_probabilities`` has one row per language. Buckets unseen in training are 0, so they add no evidence.
    """

    features: Features
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_identifier(
    docs: DataFrame,
    text_col: str = "text",
    label: str = "lang",
    features: Features = Features(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on every row that has a label and at least one letter. Duplicate rows are counted each time.

    Without such rows the model has no languages. Raises ``ValueError`` if the labels do not fit ``MAX_MODEL_CELLS``.
    """
    examples = docs.select(
        to_valid_utf8(text_col).alias("text"),
        F.col(label).cast("string").alias("label"),
    )
    examples = examples.filter(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts_df = stage(_count_ngrams(examples, features), "language-counts")
    n_buckets = 1 << features.bucket_bits
    is_doc_count = F.col("bucket") == _TEXTS_BUCKET
    class_sizes = (
        counts_df.filter(is_doc_count)
        .orderBy("label")
        .take(MAX_MODEL_CELLS // n_buckets + 1)
    )
    if len(class_sizes) * n_buckets > MAX_MODEL_CELLS:
        raise ValueError(
            f"{label} has more than {len(class_sizes) - 1} values; use fewer bucket bits or fewer labels"
        )
    languages = tuple(row["label"] for row in class_sizes)

    matrix_row = (
        F.array_position(F.lit(list(languages)).cast("array<string>"), F.col("label"))
        - 1
    )
    totals = (
        counts_df.filter(~is_doc_count)
        .select(matrix_row * n_buckets + F.col("bucket"), "count")
        .toArrow()
    )
    counts = np.zeros((len(languages), n_buckets), np.float32)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    counts[:, seen] = np.log(
        smoothed / (smoothed.sum(axis=1, keepdims=True, dtype=np.float64) + smoothing)
    )
    doc_counts = np.array([row["count"] for row in class_sizes], np.float64)
    return LanguageModel(
        features, languages, np.log(doc_counts / doc_counts.sum()), counts
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``language`` struct with the most likely ``label`` for the whole text and a ``score`` from 0 to 1.

    The score is that label's posterior probability times the fraction of the text's characters seen in training, so an
    unseen script scores low. Ties are broken alphabetically by label. A text that is null or has no letters gets
    ``und`` and 0, as does every text if the model has no languages. Invalid UTF-8 bytes do not count as letters. No
    rows are dropped.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    features = model.features
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            label_ids, scores = _classify(
                texts, features, log_priors, broadcast_log_probs.value
            )
            yield pa.StructArray.from_arrays(
                [pa.array(labels).take(label_ids), pa.array(scores)], ["label", "score"]
            )

    return docs.withColumn(
        "language",
        arrow_column(predict, "label string, score double", to_valid_utf8(text_col)),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    text_col: str = "text",
    label: str = "lang",
) -> DataFrame:
    """Keep the rows identified as one of ``languages`` (any, by default), and write the language to column ``label``.

    Rows that :func:`identify_languages` leaves undetermined or scores below ``min_score`` are dropped.
    """
    predictions = identify_languages(
        docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text")), model
    )
    is_allowed = F.col("language.label").isin(
        list(model.languages if languages is None else languages)
    )
    filtered = predictions.filter(is_allowed & (F.col("language.score") >= min_score))
    return filtered.select(
        F.col("doc").withField(label, F.col("language.label")).alias("doc")
    ).select("doc.*")


def _count_ngrams(examples: DataFrame, features: Features) -> DataFrame:
    """Return the ``count`` of every observed ``label`` and ``bucket`` pair, including ``_TEXTS_BUCKET``."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], language))
                bucket_counts = np.zeros(1 << features.bucket_bits, np.int64)
                for _, _, columns in _sparse_counts(texts, features):
                    bucket_counts += np.bincount(
                        columns.ravel(), minlength=len(bucket_counts)
                    )
                nonzero = np.flatnonzero(bucket_counts)
                buckets = np.append(nonzero, _TEXTS_BUCKET)
                counts = np.append(bucket_counts[nonzero], len(texts))
                yield pa.record_batch(
                    {
                        "label": pa.repeat(language, len(buckets)),
                        "bucket": buckets,
                        "count": counts,
                    }
                )

    partial_counts = map_in_tasks(
        examples, count_per_batch, "label string, bucket long, count long"
    )
    return partial_counts.groupBy("label", "bucket").agg(F.sum("count").alias("count"))


def _classify(
    texts: pa.Array, features: Features, log_priors: np.ndarray, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's predicted language index (``len(log_probs)`` if undetermined) and its score."""
    log_likelihood = np.zeros((len(log_probs), len(texts)))
    n_chars = np.zeros(len(texts))
    n_known = np.zeros(len(texts))
    seen = log_probs.any(axis=0)
    for rows, starts, columns in _sparse_counts(texts, features):
        for language, weights in enumerate(log_probs):
            per_character = weights.take(columns).sum(axis=0)
            log_likelihood[language, rows] += np.add.reduceat(
                per_character, starts, dtype=np.float64
            )
        n_chars[rows] += np.diff(starts, append=columns.shape[1])
        n_known[rows] += np.add.reduceat(seen.take(columns[0]), starts, dtype=np.int32)
    if not len(log_probs):
        return np.zeros(len(texts), np.int64), np.zeros(len(texts))
    # Every n-gram length covers the whole text, so divide by the number of lengths to avoid overcounting evidence.
    log_posterior = log_likelihood / features.longest + log_priors[:, None]
    confidence = 1 / np.exp(log_posterior - log_posterior.max(axis=0)).sum(axis=0)
    label_ids = np.where(n_chars > 0, log_posterior.argmax(axis=0), len(log_probs))
    return label_ids, confidence * n_known / np.maximum(n_chars, 1)


def _sparse_counts(
    texts: pa.Array, features: Features
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-grams of the texts as compressed sparse rows, in windows of a bounded number of characters.

    Each window is ``(rows, starts, columns)``: the indices of the texts it covers, their start offsets in the window
    and, per n-gram length, the bucket of the n-gram that ends at each character.
    """
    texts = texts.fill_null("")
    max_overlap = features.longest - 1
    for group in slice_by_size(pc.binary_length(texts).to_numpy(), _WINDOW_CHARS):
        codes, rows = _to_normalized_code_points(texts[group].to_pylist())
        for start in range(0, len(codes), _WINDOW_CHARS):
            overlap = min(start, max_overlap)
            window = slice(start - overlap, start + _WINDOW_CHARS)
            window_rows = rows[window][overlap:]
            starts = np.flatnonzero(np.diff(window_rows, prepend=-1))
            yield group.start + window_rows[starts], starts, _hash_ngrams(
                codes[window], rows[window], features
            )[:, overlap:]


def _to_normalized_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words, each followed by one space. Return the code points and their text indices."""
    lowered = [f"{text.lower()} " for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    distinct_codes = np.flatnonzero(np.bincount(codes))
    category_lookup = np.zeros(distinct_codes[-1] + 1, np.uint8)
    category_lookup[distinct_codes] = [
        ord(unicodedata.category(chr(code))[0]) for code in distinct_codes
    ]
    categories = category_lookup.take(codes)
    lengths = np.array([len(text) for text in lowered])
    is_letter = categories == ord("L")
    has_letter = np.logical_or.reduceat(is_letter, np.cumsum(lengths) - lengths)
    in_word = is_letter | ((categories == ord("M")) & np.repeat(has_letter, lengths))
    keep_mask = in_word | np.roll(in_word, 1)
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    return np.where(in_word, codes, np.uint32(_SPACE))[keep_mask], rows[keep_mask]


def _hash_ngrams(codes: np.ndarray, rows: np.ndarray, features: Features) -> np.ndarray:
    """Hash the n-grams that end at each character, left-padding with spaces so that none crosses a text boundary."""
    columns = np.empty((features.longest, len(codes)), np.intp)
    state = np.zeros(len(codes), np.uint32)
    text_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    for buckets in columns:
        state = (state ^ (state >> 15) ^ codes) * _MULTIPLIER
        buckets[:] = state >> (32 - features.bucket_bits)
        codes = np.roll(codes, 1)
        codes[text_starts] = _SPACE
    return columns
