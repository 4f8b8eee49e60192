"""Hash word n-grams to 64-bit keys.

Text is split on ASCII whitespace, A to Z are lowercased, and one end token is appended. An n-gram is a pair of keys:
its ``context`` (all tokens but the last) and its ``suffix`` (all tokens but the first). For a unigram these are 0 and
the token's hash.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from porchlight.llm.batches import slice_by_size

MAX_ORDER = 9
BLOCK_BYTES = 12 << 20
# Both markers are whitespace, so they cannot collide with a word.
_START, _END = b" ", b"\n"


def iter_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows into blocks of bounded ``text`` size. An oversized text gets its own block."""
    remainder = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(remainder.to_batches() if remainder else []), batch]
        )
        blocks = [
            table[part]
            for part in slice_by_size(
                pc.binary_length(table["text"]).to_numpy() + 8, BLOCK_BYTES
            )
        ]
        remainder = blocks.pop() if blocks else None
        yield from blocks
    if remainder:
        yield remainder


def hash_tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize binary texts and return a flat array of token hashes and the token count of each text."""
    tokenized = (chain(text.as_py().lower().split(), [_END]) for text in texts)
    hash_arrays = [
        np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64) for tokens in tokenized
    ]
    return np.concatenate(hash_arrays), np.array(
        [len(hashes) for hashes in hash_arrays]
    )


def ngrams_by_order(
    tokens: np.ndarray, lengths: np.ndarray, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the context and suffix of the n-gram ending at each token, for orders 1 to ``max_order``.

    Each text is left-padded with start markers.
    """
    starts = np.cumsum(lengths) - lengths
    start_context = np.array([xxh3_64_intdigest(_START)], np.uint64)
    context, suffix = np.zeros_like(tokens), tokens
    yield context, suffix
    for order in range(2, max_order + 1):
        suffix = ngram_keys(order - 1, context, suffix)
        context = np.roll(suffix, 1)
        context[starts] = start_context
        start_context = ngram_keys(order, start_context, start_context)
        yield context, suffix


def ngram_keys(order: int, context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Compute cyclic polynomial hashes: rotate the context left by ``order`` bits and XOR it with the suffix."""
    return (context << np.uint64(order) | context >> np.uint64(64 - order)) ^ suffix


def ngram_key_column() -> Column:
    """Return :func:`ngram_keys` as an expression over the ``order``, ``context`` and ``suffix`` columns."""
    return F.expr(
        "(shiftleft(context, `order`) | shiftrightunsigned(context, 64 - `order`)) ^ suffix"
    )
