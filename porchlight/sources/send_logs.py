"""Parser for the sender's ``key=value`` text logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.functions.values import is_finite, is_true
from porchlight.operators.skew import spread

# Event line formats, excluding the leading timestamp. Placeholders: C = word, N = integer, X = decimal, T = free text.
LOG_FORMATS = (
    "INFO batch_attempt campaign_id=C batch_size=N attempt=N status=N latency_ms=X",
    "WARNING rate_limited campaign_id=C attempt=N sleeping=Xs",
    "WARNING transient_error campaign_id=C attempt=N status=N sleeping=Xs",
    "WARNING batch_exception campaign_id=C attempt=N error=T sleeping=Xs latency_ms=X",
    "ERROR batch_permanent_failure campaign_id=C attempt=N status=N batch_size=N",
    "ERROR batch_retries_exhausted campaign_id=C batch_size=N",
    "ERROR batch_dropped campaign_id=C batch_size=N",
    "ERROR persist_failed campaign_id=C batch_size=N error=T duplicate_risk=true",
)
# Maps each log key to its output column name and data type.
FIELDS = {
    "campaign_id": ("campaign_id", "string"),
    "attempt": ("attempt", "int"),
    "status": ("status_code", "int"),
    "batch_size": ("batch_size", "int"),
    "latency_ms": ("latency_ms", "double"),
    "sleeping": ("delay_seconds", "double"),
    "error": ("error", "string"),
}
_COLUMN_TYPES = {
    "logged_at": "timestamp_ntz",
    "level": "string",
    "event": "string",
    **dict(FIELDS.values()),
}
EVENT_COLUMNS = ["path", "line_number", *_COLUMN_TYPES]

_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"
)
_VALUE_PATTERNS = {
    "C": "([^ ]+)",
    "N": "([0-9]+)",
    "X": r"([0-9]+\.[0-9]+)",
    "T": "(.*)",
}


def parse_send_logs(files: DataFrame) -> DataFrame:
    """Parse the ``.log`` files into one row per non-empty line, with 1-based line numbers.

    Rows where ``is_event`` is true have the typed ``EVENT_COLUMNS``. All other lines (truncated, unrecognized, or
    with an invalid timestamp or number) keep their raw text in ``line``.
    """
    logs = files.filter(F.col("path").endswith(".log"))
    raw_lines = logs.select(
        "path", F.posexplode(F.split("content", "\n")).alias("offset", "line")
    ).filter("line != ''")
    lines = spread(raw_lines, "path", "offset").withColumn(
        "fields", F.split(_extract_fields(F.col("line")), "\n")
    )
    typed_columns = {}
    is_valid = F.size("fields") == len(_COLUMN_TYPES)
    for index, (name, data_type) in enumerate(_COLUMN_TYPES.items()):
        field = F.get("fields", index)
        typed_columns[name] = F.when(field != "", F.substr(field, F.lit(2))).try_cast(
            data_type
        )
        is_valid &= (field == "") | (
            is_finite(F.col(name)) if data_type == "double" else F.col(name).isNotNull()
        )
    return (
        lines.withColumns({"line_number": F.col("offset") + 1, **typed_columns})
        .withColumn("is_event", is_true(is_valid))
        .select(
            *EVENT_COLUMNS,
            F.when(~F.col("is_event"), F.col("line")).alias("line"),
            "is_event",
        )
    )


def _extract_fields(line: Column) -> Column:
    """Rewrite an event line in one regex pass to a newline-delimited field per column: ``=<value>`` or empty."""
    line_event = F.split_part(line, F.lit(" "), F.lit(3))
    branches = []
    for log_format in LOG_FORMATS:
        level, event, *pairs = log_format.split(" ")
        pattern, groups = rf"(?s)\A({_TIMESTAMP_PATTERN}) ({level}) ({event})", [
            "logged_at",
            "level",
            "event",
        ]
        for key, _, value in (pair.partition("=") for pair in pairs):
            if key in FIELDS:
                groups.append(FIELDS[key][0])
                value = _VALUE_PATTERNS[value[0]] + value[1:]
            pattern += f" {key}={value}"
        replacement = "\n".join(
            f"=${groups.index(name) + 1}" if name in groups else ""
            for name in _COLUMN_TYPES
        )
        branches.append(
            F.when(
                line_event == event,
                F.regexp_replace(line, rf"{pattern}\z", replacement),
            )
        )
    return F.coalesce(*branches)
