"""Text tokenization. Each list of token ids is stored as a binary value of little-endian unsigned 32-bit integers."""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from porchlight.llm.batches import arrow_column, to_valid_utf8, slice_by_size

TOKEN = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Each distinct word is encoded once per slice. Memory-heavy per-word arrays are built for one part at a time.
_SLICE_BYTES = 32 << 20
_PART_BYTES = 1 << 20
_SCAN_BYTES = 1 << 18
_CALL_BYTES = 512
# Matches special tokens that pre-tokenization could split across words.
_SPLIT_BOUNDARY_PATTERN = re.compile(r"^[A-Za-z]|[ \n]|[A-Za-z][!-/]")


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, as a cheap measure of length. Null text returns 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def tokenize(
    df: DataFrame,
    text_col: str = "text",
    prompt: str | None = None,
    vocabulary: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Add ``token_ids``: the ids of the untruncated text followed by ``end_id``.

    Null text is treated as empty, and invalid UTF-8 as U+FFFD. If a ``prompt`` column is given, its ids are prepended
    and ``loss_mask`` is added with one byte per token: 0 for the prompt and 1 after it. ``vocabulary`` is the path to
    a ``tokenizers`` file on the submitting machine, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.
    """
    path = (
        Path(vocabulary)
        if vocabulary
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    end_token = F.lit(np.array(end_id, TOKEN).tobytes())
    text_ids = F.concat(_encode_column(df.sparkSession, path, text_col), end_token)
    if prompt is None:
        return df.withColumn("token_ids", text_ids)

    def build_mask(ids: Column, flag: str) -> Column:
        return F.repeat(F.lit(flag), (F.length(ids) / TOKEN.itemsize).cast("int")).cast(
            "binary"
        )

    encoded_df = df.withColumn(
        "token_ids", F.array(_encode_column(df.sparkSession, path, prompt), text_ids)
    )
    prompt_ids = F.col("token_ids")[0]
    completion_ids = F.col("token_ids")[1]
    loss_mask = F.concat(build_mask(prompt_ids, "\0"), build_mask(completion_ids, "\1"))
    return encoded_df.withColumns(
        {"token_ids": F.concat(prompt_ids, completion_ids), "loss_mask": loss_mask}
    )


def _encode_column(spark: SparkSession, vocabulary: Path, text_col: str) -> Column:
    config_json = vocabulary.read_text(encoding="utf-8")
    encode_by_word = _merges_stop_at_words(json.loads(config_json))
    driver_tokenizer = Tokenizer.from_str(config_json)
    driver_tokenizer.no_truncation()
    driver_tokenizer.no_padding()
    # Broadcast the tokenizer so that each worker unpickles it once for all its tasks. The library does not free a BPE
    # model's word cache with the model, so creating a tokenizer per task would leak megabytes each time.
    tokenizer_broadcast = spark.sparkContext.broadcast(
        (
            driver_tokenizer,
            _token_byte_lengths(driver_tokenizer) if encode_by_word else None,
        )
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, token_lengths = tokenizer_broadcast.value
        if encode_by_word and isinstance(tokenizer.model, BPE):
            # Words are deduplicated before encoding, so the cache is unnecessary.
            tokenizer.model._resize_cache(0)
        for batch in batches:
            for texts in _chunk_by_bytes(batch, _SLICE_BYTES):
                if encode_by_word:
                    yield from _encode_distinct_words(tokenizer, token_lengths, texts)
                else:
                    yield from _encode_whole_texts(tokenizer, texts)
        # Workers are reused across tasks, so memory their allocators retain counts against the executor in later stages.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return arrow_column(encode, "binary", to_valid_utf8(text_col))


def _merges_stop_at_words(config: dict) -> bool:
    """Check for plain byte-level BPE, where a word with its leading space has the same ids in any context."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    added_tokens = config["added_tokens"]
    crosses_boundary = any(
        _SPLIT_BOUNDARY_PATTERN.search(token["content"])
        or token["lstrip"]
        or token["rstrip"]
        for token in added_tokens
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"] or config["normalizer"] or crosses_boundary
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _chunk_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Group consecutive texts into chunks of at most ``max_bytes``. An oversized text gets its own chunk."""
    return (
        texts[part]
        for part in slice_by_size(
            pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
        )
    )


def _encode_whole_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[pa.Array]:
    for part in _chunk_by_bytes(texts, _PART_BYTES):
        id_arrays = (
            np.array(_encode_text(tokenizer, text or ""), TOKEN)
            for text in part.to_pylist()
        )
        yield pa.array([ids.tobytes() for ids in id_arrays], pa.binary())


def _encode_distinct_words(
    tokenizer: Tokenizer, token_lengths: np.ndarray, texts: pa.Array
) -> Iterator[pa.Array]:
    """Yield the same ids as :func:`_encode_whole_texts`, several times faster, by encoding each distinct word once."""
    pretokenized = (
        _pretokenize(part.fill_null("").cast(pa.large_string()))
        for part in _chunk_by_bytes(texts, _PART_BYTES)
    )
    parts = [
        (words.dictionary_encode(), text_bounds) for words, text_bounds in pretokenized
    ]
    distinct = pa.concat_arrays(
        [words.dictionary for words, _ in parts]
    ).dictionary_encode()
    ids = _encode_words(tokenizer, token_lengths, distinct.dictionary)
    start = 0
    for words, text_bounds in parts:
        _, offsets, data = ids.take(
            distinct.indices[start:].take(words.indices)
        ).buffers()
        yield _binary_array(np.frombuffer(offsets, np.int32)[text_bounds], data)
        start += len(words.dictionary)


def _encode_words(
    tokenizer: Tokenizer, token_lengths: np.ndarray, words: pa.Array
) -> pa.Array:
    sizes = pc.binary_length(words).to_numpy()
    # Batch words that start with whitespace and end with a visible character. Encode the rest individually.
    is_batchable = pc.match_substring_regex(words, r"(?s)^[ \n].*[\pL\pN\pP\pS]$")
    batch_slices = slice_by_size(
        np.where(is_batchable, sizes, _CALL_BYTES), _CALL_BYTES
    )
    word_batches = pa.ListArray.from_arrays(
        [0, *(batch_slice.stop for batch_slice in batch_slices)], words
    )
    joined = pc.binary_join(word_batches, pa.scalar("", pa.large_string())).to_pylist()
    ids = np.fromiter(
        chain.from_iterable(_encode_text(tokenizer, text) for text in joined), TOKEN
    )
    # Tokens cover the input bytes in order, so their cumulative lengths show where each word's ids end.
    ends = np.searchsorted(
        np.cumsum(token_lengths[ids]), np.cumsum(sizes), side="right"
    )
    return _binary_array(np.append(0, ends) * TOKEN.itemsize, ids)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed byte-level BPE boundaries. Return the words and each text's offsets into them.

    Using ASCII character classes, splits occur before a space or newline that follows a visible character, before a
    space followed by a letter, and between a letter and punctuation in the range ``!`` to ``/``.
    """
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    is_boundary = np.zeros(len(raw) + 1, bool)
    for start in range(0, len(raw), _SCAN_BYTES):
        window = raw[start : start + _SCAN_BYTES + 2]
        current = window[1:-1]
        is_visible = _in_char_range(window, "!", "~")
        is_letter = _in_char_range(window | 0x20, "a", "z")
        is_boundary[start + 1 :][: len(current)] = (
            (current == ord(" ")) & (is_visible[:-2] | is_letter[2:])
            | (current == ord("\n")) & is_visible[:-2]
            | _in_char_range(current, "!", "/") & is_letter[:-2]
        )
    is_boundary[bounds - bounds[0]] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(raw)
    )
    return words, np.searchsorted(word_offsets, bounds - bounds[0])


def _in_char_range(codes: np.ndarray, first: str, last: str) -> np.ndarray:
    return (codes >= ord(first)) & (codes <= ord(last))


def _binary_array(offsets: np.ndarray, data: np.ndarray | pa.Buffer) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(str(token).encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    table = np.zeros(max(lengths) + 1, np.int64)
    table[list(lengths)] = list(lengths.values())
    return table
