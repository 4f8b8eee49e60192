"""Detect credentials in text and classify them by ownership, using only built-in Spark functions.

A value published by many unrelated owners is treated as a documentation example. A high-entropy value with a single
owner, in any number of their repositories, is probably live. Findings contain only hashes of the values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.llm.arrays import let
from porchlight.llm.spans import find_matches, redact, search_with_prefilter
from porchlight.operators.skew import join_lookup
from porchlight.sources.folders import stage

# Common placeholders for real credentials.
PLACEHOLDER_PATTERN = (
    r"(?i)change_?me|dummy|example|placeholder|redacted|sample|xxxx|your[_-]"
)


@dataclass(frozen=True)
class Detector:
    """Detection rule for one credential format. The span is the full match, and the value is the capture ``group``.

    A ``speculative`` detector is prone to false positives, so its matches are reported only if classified as live.
    ``hint`` is a cheap prefilter pattern that every match contains, used to skip most texts early.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    speculative: bool = False
    hint: str = ""


@dataclass(frozen=True)
class OwnershipRules:
    """Thresholds: the minimum owner count for an example and the minimum entropy (bits per character) for a live value.

    A value is a placeholder only if placeholder words make up at least ``placeholder_share`` of it, since a long key
    can contain one by chance.
    """

    example_owners: int = 3
    min_entropy: float = 3.0
    placeholder_share: float = 0.15


CORE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        hint="[:=]",
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)
EXTRA_DETECTORS = (
    Detector(
        "vendor",
        r"\b(?:gh[opsru]_|glpat-|[rs]k_live_|xox[abprs]-)[A-Za-z0-9_-]{20,}",
        hint="[_-]",
    ),
    Detector(
        "jwt",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    Detector(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END [A-Z ]{0,31}-----",
        1,
        32,
    ),
    Detector("url", r"://[^\s:/@]++:([!-.0-?A-~]++)@", 1, 6),
    Detector(
        "opaque",
        r"\b(?=\w{32})(?=\w*?[0-9])(?=\w*?[a-z])(?=\w*?[A-Z])\w++",
        speculative=True,
        hint="[0-9]",
    ),
)
DETECTORS = CORE_DETECTORS + EXTRA_DETECTORS


def find_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    text: str = "text",
    detectors: Sequence[Detector] = DETECTORS,
    rules: OwnershipRules = OwnershipRules(),
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Return every row's ``keep`` columns and a ``secrets`` array of findings, ordered by start and then by detector.

    A finding has ``kind``, ``start``, ``end``, the ``value_span`` within that range, ``secret_hash``, the corpus-wide
    counts of distinct ``repositories`` and ``owners`` with its value, and a ``verdict``: ``example`` for a widely
    shared value or a placeholder, ``live`` for a high-entropy value with one owner, otherwise ``unclear``.

    Texts are never truncated, and null or empty texts have no findings. Null owners count as one owner, and an owner's
    null repositories count as one repository. Duplicate rows are preserved but do not inflate the counts. Only rows
    with a candidate are shuffled, and very frequent values are pre-aggregated within each task.
    """
    searches = [
        (detector.hint, _find_candidates(F.col(text), detector, rank))
        for rank, detector in enumerate(detectors)
    ]
    scanned_df = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.struct(*keep).alias("row"),
        F.col(repository).alias("repository"),
        F.col(owner).alias("owner"),
        search_with_prefilter(F.col(text), searches).alias("candidates"),
    )
    scanned_df = stage(scanned_df, "secret-candidates")
    has_candidates = F.size("candidates") > 0
    findings = _classify_candidates(
        scanned_df.select("row_id", "repository", "owner", F.inline("candidates")),
        rules,
    )
    matched_df = (
        scanned_df.filter(has_candidates)
        .join(findings, "row_id")
        .select("row", "secrets")
    )
    result_df = matched_df.union(
        scanned_df.filter(~has_candidates).select("row", F.array())
    )
    return result_df.select(
        F.col("row").withField("secrets", F.col("secrets")).alias("row")
    ).select("row.*")


def redact_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    text: str = "text",
    skip_verdicts: Sequence[str] = ("example",),
) -> DataFrame:
    """Replace each value detected by :func:`find_secrets` with a marker, unless its verdict is in ``skip_verdicts``.

    The name and quotes around a value are preserved, so code and URLs keep their structure. All rows and columns are
    returned, and texts with nothing to redact, including null texts, are unchanged.
    """
    nested_df = docs.select(
        F.struct("*").alias("doc"),
        F.col(repository).alias("repository"),
        F.col(owner).alias("owner"),
        F.col(text).alias("text"),
    )
    secrets_df = find_secrets(nested_df, "repository", "owner", keep=["doc"])
    original = F.col("doc")[text]
    to_redact = F.filter(
        "secrets", lambda finding: ~finding["verdict"].isin(list(skip_verdicts))
    )
    redacted = F.when(
        F.size(to_redact) > 0, redact(original, to_redact["value_span"])
    ).otherwise(original)
    return secrets_df.select(
        F.col("doc").withField(text, redacted).alias("doc")
    ).select("doc.*")


def _find_candidates(text: Column, detector: Detector, rank: int) -> Column:
    def build_candidate(match: Column, value: Column) -> Column:
        kind = F.lit(detector.kind).alias("kind")
        size = F.length(value)
        # Search from the end of the match, since the preceding key or username may contain the same string.
        value_end = match["end"] - F.length(
            F.call_function("substring_index", match["text"], value, F.lit(-1))
        )
        non_placeholder_chars = F.length(
            F.regexp_replace(value, PLACEHOLDER_PATTERN, "")
        )
        candidate = F.struct(
            match["start"].alias("start"),
            F.lit(rank).alias("rank"),
            kind,
            match["end"].alias("end"),
            F.struct(
                kind, (value_end - size).alias("start"), value_end.alias("end")
            ).alias("value_span"),
            F.sha2(value, 256).alias("secret_hash"),
            _entropy(value).alias("entropy"),
            (1 - F.try_divide(non_placeholder_chars, size)).alias("placeholder_share"),
            F.lit(detector.speculative).alias("is_speculative"),
        )
        return F.when(size >= detector.min_length, candidate)

    def extract_candidate(match: Column) -> Column:
        value = F.regexp_extract(match["text"], detector.pattern, detector.group)
        return let(
            value if detector.group else match["text"],
            lambda secret: build_candidate(match, secret),
        )

    return F.array_compact(
        F.transform(find_matches(text, detector.pattern), extract_candidate)
    )


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(value, character)) / F.length(value)
        return acc - probability * F.log2(probability)

    return F.aggregate(F.array_distinct(F.split(value, "")), F.lit(0.0), add_term)


def _classify_candidates(candidates: DataFrame, rules: OwnershipRules) -> DataFrame:
    """Assign a verdict to each candidate and collect the findings by ``row_id``."""
    occurrences = candidates.select("secret_hash", "owner", "repository").distinct()
    per_owner = occurrences.groupBy("secret_hash", "owner").count()
    ownership = per_owner.groupBy("secret_hash").agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")
    )
    is_placeholder = F.col("placeholder_share") >= rules.placeholder_share
    verdict = (
        F.when(is_placeholder | (F.col("owners") >= rules.example_owners), "example")
        .when((F.col("owners") == 1) & (F.col("entropy") >= rules.min_entropy), "live")
        .otherwise("unclear")
    )
    classified_df = join_lookup(candidates, ownership, ["secret_hash"]).withColumn(
        "verdict", verdict
    )
    fields = (
        "kind",
        "start",
        "end",
        "value_span",
        "secret_hash",
        "repositories",
        "owners",
        "verdict",
    )
    finding = F.struct(*fields).alias("finding")
    reported = F.when(
        ~F.col("is_speculative") | (F.col("verdict") == "live"),
        F.struct("start", "rank", finding),
    )
    return classified_df.groupBy("row_id").agg(
        F.sort_array(F.collect_list(reported))["finding"].alias("secrets")
    )
