"""Check that invalid UTF-8, as found in web crawls, causes no job failures or text loss."""

import pytest
from pyspark.sql import functions as F

from porchlight.llm.language import identify_languages, train_identifier
from porchlight.llm.secret_scan import redact_secrets
from porchlight.llm.tokens import tokenize
from porchlight.llm.warc import WebArchive
from porchlight.sources.tables import create_parameter_df
from tests.llm.corpus import collect_in_id_order

# The invalid bytes and the credential are synthetic test data.
INVALID_UTF8 = b"the caf\xe9 has token=Zx81Qw7LmP3 on the \xf0 wall"
REPAIRED_TEXT = INVALID_UTF8.decode(errors="replace")


@pytest.fixture
def docs(spark):
    binary_df = create_parameter_df(
        spark,
        enumerate([INVALID_UTF8, REPAIRED_TEXT.encode()]),
        "doc_id long, text binary",
    )
    return binary_df.select(
        "doc_id", F.col("text").cast("string"), F.lit("en").alias("lang")
    ).coalesce(1)


def test_language_and_tokens_match_repaired_text(docs):
    invalid, repaired = collect_in_id_order(
        identify_languages(docs, train_identifier(docs)), "language"
    )
    assert invalid == repaired == ("en", 1.0)
    invalid, repaired = collect_in_id_order(tokenize(docs), "token_ids")
    assert invalid == repaired


def test_redaction_does_not_truncate_text(docs):
    redacted = collect_in_id_order(redact_secrets(docs, "doc_id", "lang"), "text")
    assert redacted == [REPAIRED_TEXT.replace("Zx81Qw7LmP3", "[ASSIGN]")] * 2


def test_archive_preserves_raw_payload_bytes(spark, docs, tmp_path):
    pages = docs.selectExpr("doc_id AS page_id", "text AS url", "text AS html")
    archive = WebArchive(spark, str(tmp_path / "archive")).write(pages)
    assert [
        record.payload
        for record in sorted(archive.read_records(archive.index()).collect())
    ] == [
        INVALID_UTF8,
        REPAIRED_TEXT.encode(),
    ]
