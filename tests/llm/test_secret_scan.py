"""Tests for secret detection and redaction. All credentials are synthetic test data."""

import random
import re

from porchlight.llm.queries import secret_spans
from porchlight.llm.secret_scan import CORE_DETECTORS, find_secrets, redact_secrets
from porchlight.sources.tables import create_parameter_df
from tests.llm.corpus import collect_in_id_order, numbered, with_conflicting_columns

REPOSITORY_DOC_SCHEMA = "doc_id long, owner string, repository string, text string"
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
HIGH_ENTROPY_TOKEN = "q7Rk2Vx9Lm4Tz8Bw1Nc6Hy3Pd5Gf0JsAe"


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def make_repository_docs(spark, rows):
    return with_conflicting_columns(
        create_parameter_df(
            spark,
            [(doc_id, *row) for doc_id, row in enumerate(rows)],
            REPOSITORY_DOC_SCHEMA,
        )
    )


def test_core_detectors_match_reference_on_fuzzed_and_long_text(spark):
    parts = [
        "token",
        "API_KEY",
        "PassWd",
        ": ",
        "=",
        '"',
        " ",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "é😀",
        "\n",
        "x",
    ]
    rng = random.Random(2)
    texts = [None, "", "f" * 300_000, "x" * 300_000, "😀 secret=abcdef" * 5000]
    texts += ["".join(rng.choices(parts, k=16)) for _ in range(1500)]
    findings_by_doc = collect_in_id_order(
        find_secrets(numbered(spark, texts), "doc_id", "key", detectors=CORE_DETECTORS),
        "secrets",
    )
    assert [[finding[:3] for finding in findings] for findings in findings_by_doc] == [
        reference_spans(text) for text in texts
    ]


def test_owner_counts_distinguish_copied_examples_from_live_credentials(spark):
    rows = [(f"owner{i}", "docs", "token=Zx81Qw7LmP3") for i in range(3)]
    rows += [
        ("solo", repository, "token=Hk29Vb6TnR4")
        for repository in ("a", "a", "b", "c", None)
    ]
    rows += [(owner, "a", "token=Jd47Yc5SgE8") for owner in ("one", None, None)]
    rows += [
        ("solo", "a", "password: aaaaaaaa"),
        ("solo", "a", "secret=your_own_Key_91"),
    ]
    findings_by_doc = collect_in_id_order(
        find_secrets(make_repository_docs(spark, rows), "repository", "owner"),
        "secrets",
    )
    assert [
        (finding.verdict, finding.owners, finding.repositories)
        for (finding,) in findings_by_doc
    ] == [
        *[("example", 3, 3)] * 3,
        *[("live", 1, 4)] * 5,
        *[("unclear", 2, 2)] * 3,
        ("unclear", 1, 1),
        ("example", 1, 1),
    ]


def test_detects_additional_formats_and_single_owner_high_entropy_strings(spark):
    secrets_by_kind = {
        "vendor": "ghp_" + "z1" * 12,
        "jwt": "eyJabcdefgh.eyJabcdefgh.abcdefgh",
        "pem": f"-----BEGIN PRIVATE KEY-----\n{'QUJD' * 9}\n-----END PRIVATE KEY-----",
        "url": "db://admin:hunter22@host",
        "opaque": HIGH_ENTROPY_TOKEN,
    }
    rows = [("solo", "a", text) for text in secrets_by_kind.values()] + [
        (owner, "a", HIGH_ENTROPY_TOKEN[::-1]) for owner in "xy"
    ]
    findings_by_doc = collect_in_id_order(
        find_secrets(make_repository_docs(spark, rows), "repository", "owner"),
        "secrets",
    )
    assert [[finding.kind for finding in findings] for findings in findings_by_doc] == [
        [kind] for kind in secrets_by_kind
    ] + [[], []]


def test_redaction_skips_examples_and_preserves_rows_and_columns(spark):
    rows = [(owner, "a", "token=Zx81Qw7LmP3") for owner in "xyz"]
    rows += [("x", "a", "é token = '0123456789abcdef01234567' ok"), ("x", "a", None)]
    docs = make_repository_docs(spark, rows)
    redacted_df = redact_secrets(docs.union(docs), "repository", "owner")
    assert redacted_df.columns == docs.columns
    assert collect_in_id_order(redacted_df, "text")[::2] == [
        "token=Zx81Qw7LmP3"
    ] * 3 + ["é token = '[ASSIGN]' ok", None]
    assert (
        redact_secrets(make_repository_docs(spark, []), "repository", "owner").collect()
        == []
    )


def test_redacts_only_secret_value_even_with_incidental_placeholder_substring(spark):
    # All credentials are synthetic test data.
    format_pem = "-----BEGIN PRIVATE KEY-----{}-----END PRIVATE KEY-----".format
    expected = {
        format_pem(
            f"\n{HIGH_ENTROPY_TOKEN}XxXx{HIGH_ENTROPY_TOKEN[::-1]}\n"
        ): format_pem("[PEM]"),
        "😀 db://hunter22:hunter22@host/path": "😀 db://hunter22:[URL]@host/path",
        '{"password": "password", "port": 1}': '{"password": "[ASSIGN]", "port": 1}',
        "ghp_" + "x" * 36: "ghp_" + "x" * 36,
    }
    redacted_df = redact_secrets(
        make_repository_docs(spark, [("solo", "a", text) for text in expected]),
        "repository",
        "owner",
    )
    assert collect_in_id_order(redacted_df, "text") == list(expected.values())


def test_job_spans_match_reference_on_sample_data(spark, sample_dir, sample_docs):
    expected = [
        ",".join("%s:%d:%d" % span for span in reference_spans(doc["text"]))
        for doc in sample_docs
    ]
    assert collect_in_id_order(secret_spans(spark, sample_dir), "spans") == expected
