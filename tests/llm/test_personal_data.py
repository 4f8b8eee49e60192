"""Tests for PII detection and redaction. All addresses and numbers are synthetic test data."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from porchlight.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from porchlight.llm.queries import personal_data_spans
from porchlight.llm.spans import redact
from tests.llm.corpus import collect_in_id_order, numbered


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def is_card(text):
    digits = extract_digits(text)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
]


def reference_spans(text):
    matches = (
        (kind, match, is_valid)
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def collect_personal_data(spark, texts, **options):
    return collect_in_id_order(
        find_personal_data(numbered(spark, texts), **options), "personal_data"
    )


def test_core_recognizers_match_reference_on_fuzzed_text(spark):
    parts = [
        "a@b.c",
        "_d",
        "@",
        ".",
        "-",
        " ",
        "+1 (017) 555-7713",
        "4111 1111 1111 1111",
        "10.0.0.255",
        "256",
        "007",
    ]
    parts += ["99999999999", "é", "😀", "\n", "order ", "+", "1"]
    rng = random.Random(1)
    texts = [None, "", *("".join(rng.choices(parts, k=14)) for _ in range(1500))]
    spans_by_doc = collect_personal_data(spark, texts, recognizers=CORE_RECOGNIZERS)
    assert [[span[:3] for span in spans] for spans in spans_by_doc] == [
        reference_spans(text) for text in texts
    ]


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    expected = {
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.85)],
        "my bank: GB82WEST12345698765432": [("iban", 1.0)],
        "GB83 WEST 1234 5698 7654 32": [],
        "4111111111111112": [],
        "order 4111111111111111": [("card", 0.65)],
        "3782 822463 10005": [("amex", 0.55)],
        "serial 3782 822463 10005": [],
        "IMEI 490154203237518": [("imei", 0.65)],
        "123-45-6789": [],
        "123-45-6789 is my SSN": [("ssn", 0.75)],
        "ssn" + " " * 41 + "123-45-6789": [],
        "Call (212) 555-0100": [("tel", 0.75)],
    }
    assert [
        [(span.kind, span.score) for span in spans]
        for spans in collect_personal_data(spark, expected)
    ] == list(expected.values())


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "a" * 300_000 + " x@y.z",
        "1" * 300_000,
        "a@b" + ".c" * 100_000,
        "+" + "1 " * 100_000,
        "é a@b.c" * 20_000,
    ]
    spans_by_doc = collect_personal_data(spark, texts)
    assert [len(spans) for spans in spans_by_doc] == [1, 0, 1, 0, 20_000]
    assert spans_by_doc[4][-1][:3] == ("email", 139_995, 140_000)


def test_preserves_duplicate_rows_and_other_columns_and_handles_empty_input(spark):
    docs = numbered(spark, ["a@b.c"]).withColumn("personal_data", F.lit(1))
    rows = find_personal_data(docs.union(docs)).collect()
    assert [(row["start"], len(row["personal_data"])) for row in rows] == [
        ("mine", 1)
    ] * 2
    assert find_personal_data(numbered(spark, [])).collect() == []


def test_redaction_merges_overlapping_spans_and_preserves_other_characters(spark):
    texts = [
        "\ufeff😀 a@b.c\ufeff and +1 1.2.3.4567890 or x@10.0.0.1!",
        "clean",
        "",
        None,
    ]
    docs = find_personal_data(numbered(spark, texts)).withColumn(
        "text", redact(F.col("text"), F.col("personal_data"))
    )
    assert collect_in_id_order(docs, "text") == [
        "\ufeff😀 [EMAIL]\ufeff and [PHONE] or [EMAIL]!",
        "clean",
        "",
        None,
    ]


def test_job_hashes_sample_spans_without_python_udfs(spark, sample_dir, sample_docs):
    result_df = personal_data_spans(spark, sample_dir)
    expected = [
        ",".join("%s:%d:%d" % span for span in reference_spans(doc["text"]))
        for doc in sample_docs
    ]
    assert collect_in_id_order(result_df, "spans") == expected
    assert collect_in_id_order(result_df, "base_sha256") == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected
    ]
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_iban_span_excludes_trailing_bic_or_amount(spark):
    # Example IBANs that do not belong to real accounts.
    ibans = [
        "BE68 5390 0754 7034",
        "AT611904300234573201",
        "ES91 2100 0418 4502 0005 1332",
        "NO93 8601 1117 947",
    ]
    cases = [
        (iban, suffix)
        for iban in ibans
        for suffix in (" BIC ABCDBEBB", " 2500 EUR", ".")
    ]
    spans_by_doc = collect_in_id_order(
        find_personal_data(numbered(spark, map("".join, cases))), "personal_data"
    )
    iban_spans = [
        [span[1:3] for span in spans if span.kind == "iban"] for spans in spans_by_doc
    ]
    assert iban_spans == [[(0, len(iban))] for iban, _ in cases]
