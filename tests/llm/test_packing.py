import os
import random
import tracemalloc
import zlib
from collections import defaultdict
from itertools import accumulate
from string import ascii_lowercase

import numpy as np
import psutil
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from porchlight.llm.packing import PackingLimits, assemble_sequences, pack_examples
from porchlight.llm.queries import packed_documents
from porchlight.llm.tokens import DEFAULT_VOCABULARY, TOKEN, tokenize
from porchlight.sources.tables import create_parameter_df
from tests.llm.corpus import collect_in_id_order, numbered, with_conflicting_columns


def vocabulary_path(name=DEFAULT_VOCABULARY):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=DEFAULT_VOCABULARY):
    encodings = Tokenizer.from_file(vocabulary_path(name)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 0], TOKEN) for encoding in encodings]


def examples(spark, specs):
    """Create a DataFrame of examples from (doc_id, token count, trailing loss token count) tuples."""
    rows = [
        (
            doc_id,
            np.arange(n, dtype=TOKEN).tobytes(),
            bytes(n - n_loss) + b"\1" * n_loss,
        )
        for doc_id, n, n_loss in specs
    ]
    return with_conflicting_columns(
        create_parameter_df(spark, rows, "doc_id long, token_ids binary, mask binary")
    ).coalesce(1)


def group_pieces(segments, group_col, offset_col):
    groups = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment[offset_col]):
        groups[segment[group_col]].append(segment)
    for group in groups.values():
        assert [segment[offset_col] for segment in group] == [
            0,
            *accumulate(segment["length"] for segment in group[:-1]),
        ]
    return groups


def generate_random_texts(count, distinct_words):
    """Generate texts of 500 synthetic words (about 3 kB) each."""
    rng = random.Random(7)
    words = ["".join(rng.choices(ascii_lowercase, k=5)) for _ in range(distinct_words)]
    return [" ".join(rng.choices(words, k=500)) for _ in range(count)]


@pytest.fixture
def tokenizing_task(spark, monkeypatch):
    """Capture the function a Python worker runs once per task to map text batches to token ID batches."""
    captured_functions = []

    def capture_function(function, returns, source):
        captured_functions.append(function)
        return source.cast(returns)

    monkeypatch.setattr("porchlight.llm.tokens.arrow_column", capture_function)
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "false")
    tokenize(numbered(spark, []))
    return captured_functions[0]


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_full_text(spark, name):
    parts = [" ", " ", "  ", "\n", "\t", "\u00a0", "\u2003", "\x1c"]
    parts += ["a", "'s", "'", "é", "😀", "12", ".", "<|endoftext|>"]
    rng = random.Random(5)
    texts = [
        None,
        "",
        " ",
        "word " * 30_000,
        *("".join(rng.choices(parts, k=12)) for _ in range(3000)),
        None,
    ]
    actual = collect_in_id_order(
        tokenize(numbered(spark, texts), vocabulary=vocabulary_path(name)), "token_ids"
    )
    assert actual == [ids.tobytes() for ids in reference_token_ids(texts, name)]


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_token_ids_stay_aligned_with_rows_in_large_batch(spark, name):
    short_texts = generate_random_texts(500, distinct_words=20_000)
    texts = [
        None,
        " ".join(short_texts),
        "",
        None,
        "\n".join(short_texts[::-1]),
        *short_texts,
        "",
    ]
    actual = collect_in_id_order(
        tokenize(numbered(spark, texts).coalesce(1), vocabulary=vocabulary_path(name)),
        "token_ids",
    )
    assert actual == [ids.tobytes() for ids in reference_token_ids(texts, name)]


def test_worker_does_not_leak_memory_across_tasks(tokenizing_task):
    texts = pa.array(generate_random_texts(40, distinct_words=20_000))
    rss_samples = []
    for _ in range(40):
        assert sum(map(len, tokenizing_task([texts]))) == len(texts)
        rss_samples.append(psutil.Process().memory_info().rss)
    assert rss_samples[-1] - rss_samples[4] < 30 << 20


def test_word_splitting_peak_memory_is_below_batch_size(tokenizing_task):
    texts = pa.array(generate_random_texts(80, distinct_words=1000) * 100)
    tracemalloc.start()
    try:
        assert sum(map(len, tokenizing_task([texts]))) == len(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < texts.nbytes


def test_handles_all_empty_texts_and_masks_prompt_from_loss(spark):
    assert (
        collect_in_id_order(tokenize(numbered(spark, [None, ""])), "token_ids")
        == [bytes(4)] * 2
    )
    # The prompt and response are synthetic test data.
    row = tokenize(
        create_parameter_df(spark, [("Say hello", "Hello")], "ask string, text string"),
        prompt="ask",
    ).first()
    assert (len(row.token_ids), row.loss_mask) == (16, b"\0\0\1\1")


@pytest.mark.parametrize("padding", [None, 2])
def test_respects_all_limits_and_packs_each_token_once(spark, padding):
    rng = random.Random(6)
    limits = PackingLimits(tokens=64, segments=5, loss_tokens=24, padding=padding)
    specs = [
        (doc_id, size, rng.randint(0, size))
        for doc_id, size in enumerate(rng.choices([*range(1, 50), 900], k=600))
    ]
    segments = pack_examples(
        examples(spark, specs), limits, loss_mask="mask", window=100
    ).collect()
    for sequence in group_pieces(segments, "sequence_id", "offset").values():
        assert (
            len(sequence) <= 5 and sum(segment["length"] for segment in sequence) <= 64
        )
        assert sum(sum(segment.loss_mask) for segment in sequence) <= 24
    segments_by_doc = group_pieces(segments, "doc_id", "start")
    for doc_id, size, n_loss in specs:
        assert (
            b"".join(segment.token_ids for segment in segments_by_doc[doc_id])
            == np.arange(size, dtype=TOKEN).tobytes()
        )
        assert len(segments_by_doc[doc_id]) == 1 or padding or size > 64 or n_loss > 24


def test_packs_complementary_examples_into_same_sequence(spark):
    specs = [(doc_id, 5, 0) for doc_id in range(4)] + [
        (doc_id, 5, 4) for doc_id in range(4, 8)
    ]
    segments = pack_examples(
        examples(spark, specs), PackingLimits(10, 4, 4), loss_mask="mask"
    ).collect()
    assert len(group_pieces(segments, "sequence_id", "offset")) == 4


def test_handles_null_or_duplicate_keys_empty_examples_and_empty_input(spark):
    segments = pack_examples(
        examples(spark, [(None, 3, 3), (1, 2, 2), (1, 2, 2), (2, 0, 0)])
    ).collect()
    assert [(segment.doc_id, segment.offset) for segment in segments] == [
        (None, 0),
        (1, 3),
        (1, 5),
    ]
    assert pack_examples(tokenize(numbered(spark, []))).collect() == []


def test_pads_sequences_unless_length_is_power_of_two(spark):
    limits = PackingLimits(8, 1, 8)
    sequences = assemble_sequences(
        pack_examples(examples(spark, [(0, 4, 4), (1, 5, 5)]), limits), limits, pad_id=9
    )
    actual = {
        tuple(np.frombuffer(row.token_ids, TOKEN)): sum(row.loss_mask)
        for row in sequences.collect()
    }
    assert actual == {(0, 1, 2, 3): 4, (0, 1, 2, 3, 4, 9, 9, 9): 5}


def test_job_packs_sample_data_with_low_padding_overhead(
    spark, sample_dir, sample_docs
):
    segments = packed_documents(spark, sample_dir).collect()
    expected_ids = reference_token_ids([doc["text"] for doc in sample_docs])
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            expected_ids[segment.doc_id][segment.start :][: segment["length"]].tobytes()
        )
    token_counts = {
        doc_id: sum(segment["length"] for segment in group)
        for doc_id, group in group_pieces(segments, "doc_id", "start").items()
    }
    assert token_counts == {doc_id: len(ids) for doc_id, ids in enumerate(expected_ids)}
    assert (
        sum(token_counts.values())
        / (1024 * len(group_pieces(segments, "sequence_id", "offset")))
        > 0.995
    )
