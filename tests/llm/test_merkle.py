import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from porchlight.llm.merkle import compare_trees, fingerprint_documents, merkle_tree
from porchlight.sources.tables import create_parameter_df
from tests.llm.corpus import collect_in_id_order, numbered

LINES = [f"Line {number} starts. It ends with é😀{number}.\n" for number in range(60)]


def diff_text_pairs(spark, pairs):
    pairs_df = create_parameter_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "doc_id long, a string, b string",
    )
    trees_df = pairs_df.withColumns({side: merkle_tree(F.col(side)) for side in "ab"})
    return collect_in_id_order(compare_trees(trees_df, "a", "b"), "edits")


def count_sentences(text):
    paragraphs = re.findall(r"[^\n]+\n*|\n+", text)
    return Counter(
        sentence
        for paragraph in paragraphs
        for sentence in re.findall(r"[^.!?]+[.!?]*\s*|[.!?]+\s*", paragraph)
    )


def test_root_hashes_match_iff_texts_match(spark):
    rng = random.Random(3)
    texts = [
        None,
        "",
        *("".join(rng.choices("a. \n", k=rng.randrange(6))) for _ in range(600)),
    ]
    fingerprints = collect_in_id_order(
        fingerprint_documents(numbered(spark, texts)), "fingerprint"
    )
    assert (
        len(set(fingerprints))
        == len(set(zip(fingerprints, (text or "" for text in texts))))
        == len(set(texts) - {None})
    )
    assert fingerprint_documents(numbered(spark, [])).collect() == []


def test_inserting_paragraph_preserves_other_section_hashes(spark):
    texts = ["".join(LINES), "".join([*LINES[:30], "New.\n", *LINES[30:]])]
    old, new = collect_in_id_order(
        fingerprint_documents(numbered(spark, texts)), "merkle_tree"
    )
    assert len(old.children) > 3
    assert (
        len(
            {section.hash for section in old.children}
            - {section.hash for section in new.children}
        )
        <= 1
    )


def test_tree_diff_locates_edited_spans(spark):
    old = "".join(LINES)
    new = old.replace("Line 7 starts", "Line seven starts").replace(
        LINES[40] + LINES[41], ""
    )
    long_text = "".join(f"Sentence {number}. " for number in range(20_000))
    pairs = [
        (old, new),
        (old, old),
        (None, ""),
        ("a", None),
        (old, "".join(LINES[::-1])),
        (long_text, long_text + "More."),
    ]
    edited, unchanged, empty, deleted, reordered, appended = diff_text_pairs(
        spark, pairs
    )
    assert [old[start:end] for start, end in edited.removed] == [
        "Line 7 starts. ",
        LINES[40] + LINES[41],
    ]
    assert [new[start:end] for start, end in edited.added] == ["Line seven starts. "]
    assert unchanged == empty == reordered == ([], [], 1.0)
    assert deleted == ([(0, 1)], [], 0.0)
    assert (appended.removed, appended.added) == (
        [],
        [(len(long_text), len(long_text) + 5)],
    )


def test_similarity_is_fraction_of_characters_in_shared_sentences(spark):
    rng = random.Random(4)
    pairs = [
        ["".join(rng.choices(["a. ", "bb! ", "c", "\n", "# d\n"], k=30)) for _ in "ab"]
        for _ in range(100)
    ]
    shared_lengths = [
        sum(
            len(sentence) * count
            for sentence, count in (count_sentences(a) & count_sentences(b)).items()
        )
        for a, b in pairs
    ]
    expected = [
        2 * shared / (len(a) + len(b)) for shared, (a, b) in zip(shared_lengths, pairs)
    ]
    assert [edits.likeness for edits in diff_text_pairs(spark, pairs)] == pytest.approx(
        expected
    )
