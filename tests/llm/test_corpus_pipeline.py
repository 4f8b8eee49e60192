import re

import pytest

import corpus_pipeline
from porchlight.sources.folders import stage
from porchlight.sources.tables import create_parameter_df
from tests.llm.corpus import DOCUMENT_SCHEMA, with_conflicting_columns

PROSE = "the quick brown fox jumps over the lazy dog"
LONG_TEXT = " ".join(f"the fox {number}" for number in range(30_000))
SAMPLE_SECRET = re.compile(r'(?i)(?<=token = ")[0-9a-f]+')
# The credential is synthetic test data.
EDGE_CASE_ROWS = [
    (1, PROSE, "en", "a", 43),
    (1, PROSE, "en", "a", 43),
    (2, None, None, None, None),
    (3, "", "en", "a", 0),
    (None, "the dog has token=Zx81Qw7LmP3 over the lazy fox", None, None, None),
    (4, LONG_TEXT, "en", "b", 1),
    (5, f"{LONG_TEXT} and the dog", "en", "c", 1),
]


def test_every_stage_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        create_parameter_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    )
    results = {
        name: transform(spark, docs, "").collect()
        for name, transform in corpus_pipeline.STAGES
    }
    ids_by_stage = {
        name: sorted(row.doc_id or 0 for row in rows) for name, rows in results.items()
    }
    assert ids_by_stage["language_id"] == [0, 1, 1, 4, 5]
    assert ids_by_stage["simhash_near_dedup"] == [0, 1, 2, 4]
    assert (
        ids_by_stage["secret_scan"]
        == ids_by_stage["source_mixing"]
        == [0, 1, 1, 2, 3, 4, 5]
    )
    assert (
        None,
        "the dog has token=[ASSIGN] over the lazy fox",
        None,
        None,
        44,
    ) in results["secret_scan"]
    assert sorted(row.doc_id or 0 for row in results["packing"] if row.start == 0) == [
        0,
        1,
        1,
        2,
        3,
        4,
        5,
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_parameter_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_each_stage_transforms_sample_data(spark, sample_dir, sample_docs):
    docs, stage_outputs = spark.read.parquet(f"{sample_dir}/documents.parquet"), []
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, sample_dir), name)
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        stage_outputs.append({row.doc_id: row.text for row in docs.collect()})
    identified, deduplicated, redacted, mixed = stage_outputs
    assert len(identified) > 0.99 * len(sample_docs)
    assert len(set(deduplicated.values())) == len(deduplicated) < len(identified)
    assert redacted.keys() == deduplicated.keys()
    changed_ids = {
        doc_id for doc_id in deduplicated if redacted[doc_id] != deduplicated[doc_id]
    }
    assert changed_ids and all(
        redacted[doc_id] == SAMPLE_SECRET.sub("[ASSIGN]", deduplicated[doc_id])
        for doc_id in changed_ids
    )
    word_counts = [
        sum(len(text.split()) for text in texts.values()) for texts in (redacted, mixed)
    ]
    assert word_counts[1] == pytest.approx(0.8 * word_counts[0], rel=0.03)
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs, sample_dir).collect()
    } == mixed.keys()
