"""Read, validate and write the legacy JSON sent logs that workers used before the ledger.

A log is named ``<campaign>_<YYYY-MM-DD>.json`` and contains ``{"<campaign>": ["<renter>", ...]}`` with sorted,
distinct ids. The run date comes from the file name and the campaign from the JSON key.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.operators.skew import spread
from porchlight.sources.folders import Folder
from porchlight.sources.schemas import (
    CAMPAIGN_DAY_KEY,
    LEDGER_KEY,
    RENTER_FIRST_LEDGER_KEY,
)
from porchlight.sources.task_files import TaskFolder, map_in_tasks

_DATED_FILENAME_PATTERN = r"_((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\.json\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Captures a JSON string after its opening quote, up to the end of the input if the string is unterminated.
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_TAG = "s"
# Characters that URL encoding leaves unescaped but Spark treats as a glob wildcard or a hidden-file prefix.
_FILENAME_ESCAPES = {r"\*": "%2A", "^_": "%5F", r"^\.": "%2E"}
# Each chunk of an exported file holds at most 2 ** _CHUNK_BITS ids.
_CHUNK_BITS = 12


def parse_sent_logs(files: DataFrame) -> DataFrame:
    """Parse the ``.json`` files, adding ``run_date`` (null if undated) and ``lists`` (null if corrupt).

    A valid log is exactly one JSON object of string arrays. ``lists`` holds a ``(campaign_id, renter_ids)`` struct
    for each key. Duplicate keys keep their last value.
    """
    # from_json ignores trailing content after the first value, so append a sentinel that it reaches only if the
    # content is one complete value. The sentinel is the content's own hash, so a file cannot forge it.
    sentinel = F.md5("content")
    # from_json also coerces any value to a string if the schema asks for one. Tag real strings to distinguish them.
    tagged = F.regexp_replace("content", _JSON_STRING_PATTERN, f'"{_STRING_TAG}$1')
    wrapped = F.concat(F.lit("["), tagged, F.lit(',{"'), sentinel, F.lit('":0}]'))
    parsed = F.from_json(wrapped, "array<map<string, string>>", _STRICT_JSON_OPTIONS)
    is_complete = (F.size("parsed") == 2) & F.array_contains(
        F.map_keys(F.get("parsed", 1)), sentinel
    )
    members = F.when(is_complete, _deduplicate_json_keys(F.get("parsed", 0)))
    lists = F.transform("members", _parse_id_list)
    is_valid = F.forall(
        "lists",
        lambda entry: F.forall(
            entry.renter_ids, lambda renter_id: renter_id.isNotNull()
        ),
    )
    logs = spread(files.filter(F.col("path").endswith(".json")), "path")
    for name, expr in {"parsed": parsed, "members": members, "lists": lists}.items():
        logs = _with_column_no_inline(logs, name, expr)
    run_date = F.regexp_extract("path", _DATED_FILENAME_PATTERN, 1).try_cast("date")
    return logs.select(
        *files.columns,
        run_date.alias("run_date"),
        F.when(is_valid, F.col("lists")).alias("lists"),
    )


def check_sent_logs(files: DataFrame) -> DataFrame:
    """Return each log's ``state``: 'leftover', 'corrupt', 'undated', 'untidy' (unsorted or duplicate ids) or 'ok'."""
    id_lists = F.col("lists.renter_ids")
    state = (
        F.when(F.col("lists").isNull(), "corrupt")
        .when(F.col("run_date").isNull(), "undated")
        .when(
            F.exists(id_lists, lambda ids: ids != F.sort_array(F.array_distinct(ids))),
            "untidy",
        )
        .otherwise("ok")
    )
    logs = parse_sent_logs(files).select(
        "path",
        state.alias("state"),
        F.array_size("lists").cast("bigint").alias("campaigns"),
        F.aggregate(
            id_lists, F.lit(0).cast("bigint"), lambda total, ids: total + F.size(ids)
        ).alias("entries"),
    )
    temp_files = files.filter(F.col("path").endswith(".json.tmp")).select(
        "path", F.lit("leftover").alias("state")
    )
    return logs.unionByName(temp_files, allowMissingColumns=True)


def extract_ledger_entries(logs: DataFrame) -> DataFrame:
    """Explode valid, dated logs from :func:`parse_sent_logs` into one row per file and ledger entry, with its host."""
    return (
        logs.dropna(subset="run_date")
        .select("host", "run_date", F.inline("lists"))
        .select(
            "host",
            *CAMPAIGN_DAY_KEY,
            F.explode(F.array_distinct("renter_ids")).alias("renter_id"),
        )
    )


def compare_with_ledger(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile the output of :func:`extract_ledger_entries` with the ledger.

    Returns one row per entry, with the number of ``files`` that list it and whether it is ``already_known``.
    """
    return (
        entries.unionByName(ledger, allowMissingColumns=True)
        .groupBy(LEDGER_KEY)
        .agg(
            F.count("host").alias("files"),
            F.bool_or(F.col("host").isNull()).alias("already_known"),
        )
        .filter(F.col("files") > 0)
    )


def cross_worker_double_sends(entries: DataFrame) -> DataFrame:
    """Return the entries from :func:`extract_ledger_entries` that more than one host logged as sent."""
    return (
        entries.groupBy(RENTER_FIRST_LEDGER_KEY)
        .agg(F.sort_array(F.collect_set("host")).alias("hosts"))
        .select(*LEDGER_KEY, F.size("hosts").alias("host_count"), "hosts")
        .filter(F.col("host_count") > 1)
    )


def write_sent_logs(ledger: DataFrame, folder: Folder) -> None:
    """Write one log per campaign and run date, atomically replacing any file of the same name.

    Sorting and encoding are range-partitioned by renter id, so a large campaign's file is prepared by many tasks
    and its writer only streams encoded chunks. Characters that are unsafe in a file name are percent-encoded.
    """
    ids_json = F.to_json(F.sort_array(F.collect_list("renter_id")))
    encoded_name = F.url_encode(
        F.concat("campaign_id", F.lit("_"), "run_date", F.lit(".json"))
    )
    for pattern, replacement in _FILENAME_ESCAPES.items():
        encoded_name = F.regexp_replace(encoded_name, pattern, replacement)
    # Rows are deduplicated and fully sorted before they are numbered, so a retried task produces the same chunks.
    chunks = (
        ledger.distinct()
        .repartitionByRange(*LEDGER_KEY)
        .sortWithinPartitions(LEDGER_KEY)
        .withColumn("piece", F.shiftright(F.monotonically_increasing_id(), _CHUNK_BITS))
        .groupBy(*CAMPAIGN_DAY_KEY, "piece")
        .agg(ids_json.alias("ids"))
        .select(
            encoded_name.alias("name"),
            "piece",
            F.to_json(F.array("campaign_id")).alias("key"),
            "ids",
        )
        .repartition("name")
        .sortWithinPartitions("name", "piece")
    )
    uri = folder.create().uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = TaskFolder(uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for (file_name, key), file_rows in groupby(rows, itemgetter("name", "key")):
            target.replace(
                file_name, _iter_json_chunks(key, map(itemgetter("ids"), file_rows))
            )
        yield from ()

    map_in_tasks(chunks, write_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def read_sent_logs(folder: Folder) -> DataFrame:
    """Read a folder of logs into one row per file and campaign, preserving id order. Fails on malformed files."""
    lists = F.from_json(
        F.col("content").cast("string"),
        "map<string, array<string>>",
        {"mode": "FAILFAST"},
    )
    # Decode twice: Spark URI-encodes the file name on top of the encoding it was written with.
    file_name = F.url_decode(F.url_decode("_metadata.file_name"))
    return (
        folder.spark.read.load(
            folder.path, format="binaryFile", pathGlobFilter="*.json"
        )
        .select(
            file_name.alias("file_name"),
            F.explode(lists).alias("campaign_id", "renter_ids"),
        )
        .select(
            "file_name",
            "campaign_id",
            F.size("renter_ids").cast("bigint").alias("renter_count"),
            "renter_ids",
        )
    )


def _iter_json_chunks(key_json: str, id_arrays: Iterator[str]) -> Iterator[str]:
    """Stream a JSON object that concatenates the id arrays under one key, given as a single-element JSON array."""
    yield f"{{{key_json[1:-1]}: ["
    for index, ids_json in enumerate(id_arrays):
        yield f",{ids_json[1:-1]}" if index else ids_json[1:-1]
    yield "]}"


def _with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column through a generator, so the optimizer cannot inline an expensive parse into filters."""
    return df.withColumn(name, F.explode(F.array(expr)))


def _deduplicate_json_keys(document: Column) -> Column:
    keys = F.map_keys(document)
    members = F.map_entries(document)
    deduped = F.filter(
        members,
        lambda member, i: F.array_position(F.reverse(keys), member.key)
        == F.size(keys) - i,
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), members).otherwise(
        deduped
    )


def _parse_id_list(member: Column) -> Column:
    """Parse a JSON member into ``(campaign_id, renter_ids)``. Non-array values and non-string elements become null."""
    elements = F.when(
        member.value.startswith("["), F.from_json(member.value, "array<string>")
    )
    return F.struct(
        _strip_string_tag(member.key).alias("campaign_id"),
        F.transform(elements, _strip_string_tag).alias("renter_ids"),
    )


def _strip_string_tag(text: Column) -> Column:
    return F.when(
        text.startswith(_STRING_TAG), F.substr(text, F.lit(len(_STRING_TAG) + 1))
    )
