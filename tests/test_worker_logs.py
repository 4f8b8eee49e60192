"""Tests for worker JSON and text log processing, checked against pure Python reference parsers."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import functions as F

from porchlight.plans.audits.duplicates import cross_worker_double_sends
from porchlight.plans.ingest import worker_logs
from porchlight.session import session_settings
from porchlight.sources.folders import Folder
from porchlight.sources.send_logs import FIELDS, LOG_FORMATS
from porchlight.sources.sent_logs import (
    check_sent_logs,
    extract_ledger_entries,
    parse_sent_logs,
    write_sent_logs,
)
from tests.support import (
    RUN_DATE,
    assert_same_rows,
    collect_rows,
    read_stored_rows,
    table,
    collect_values,
)


def parse_json_lists(content: str | None) -> dict | None:
    try:
        parsed = json.loads(content or "")
    except ValueError:
        return None
    is_valid = isinstance(parsed, dict) and all(
        isinstance(ids, list) and all(isinstance(renter_id, str) for renter_id in ids)
        for ids in parsed.values()
    )
    return parsed if is_valid else None


def parse_date_from_path(path: str) -> date | None:
    try:
        return datetime.strptime(path[-16:], "_%Y-%m-%d.json").date()
    except ValueError:
        return None


def group_hosts_by_entry(data_dir: str) -> dict[tuple, list[str]]:
    hosts_by_entry = defaultdict(list)
    for file in read_stored_rows(data_dir, "worker_files"):
        for campaign_id, ids in (
            parse_date_from_path(file["path"])
            and parse_json_lists(file["content"])
            or {}
        ).items():
            for renter_id in set(ids):
                hosts_by_entry[
                    campaign_id, parse_date_from_path(file["path"]), renter_id
                ].append(file["host"])
    return hosts_by_entry


def parse_log_event(line: str) -> tuple | None:
    field_patterns = {"C": "[^ ]+", "N": "[0-9]+", "X": "[0-9]+[.][0-9]+", "T": ".*"}
    converters = {"string": str, "int": int, "double": float}
    timestamp, _, message = line.partition(" ")
    for log_format in LOG_FORMATS:
        pattern = re.sub(
            r"(\w+)=([CNXT])",
            lambda field: f"{field[1]}=(?P<{field[1]}>{field_patterns[field[2]]})",
            log_format,
        )
        if (match := re.fullmatch(pattern, message, re.DOTALL)) and len(
            timestamp
        ) == 23:
            values = {
                key: converters[FIELDS[key][1]](text)
                for key, text in match.groupdict().items()
            }
            if any(
                value == math.inf or isinstance(value, int) and value >= 2**31
                for value in values.values()
            ):
                return None
            try:
                return (
                    datetime.strptime(timestamp, "%Y-%m-%dT%H:%M:%S.%f"),
                    *message.split()[:2],
                    *map(values.get, FIELDS),
                )
            except ValueError:
                return None
    return None


def test_sent_log_states_match_reference(spark, data_dir):
    def build_expected_row(path, ids_by_campaign):
        if path.endswith(".tmp") or ids_by_campaign is None:
            return path, "leftover" if path.endswith(".tmp") else "corrupt", None, None
        is_sorted_and_unique = all(
            ids == sorted(set(ids)) for ids in ids_by_campaign.values()
        )
        state = (
            "undated"
            if not parse_date_from_path(path)
            else "ok" if is_sorted_and_unique else "untidy"
        )
        return (
            path,
            state,
            len(ids_by_campaign),
            sum(map(len, ids_by_campaign.values())),
        )

    files = (
        file
        for file in read_stored_rows(data_dir, "worker_files")
        if file["path"].endswith((".json", ".json.tmp"))
    )
    expected = (
        build_expected_row(file["path"], parse_json_lists(file["content"]))
        for file in files
    )
    assert_same_rows(
        collect_rows(worker_logs.check_sent_logs(spark, data_dir)), expected
    )


def test_import_adds_missing_entries_once_and_quarantines_corrupt_logs(
    spark, data_dir, store
):
    hosts_by_entry = group_hosts_by_entry(data_dir)
    existing_entries = Counter(
        tuple(row.values()) for row in read_stored_rows(data_dir, "sent_ledger")
    )
    imported_df = worker_logs.import_sent_logs(
        spark, data_dir, store_dir=store.root.path
    )
    assert_same_rows(
        collect_rows(imported_df),
        (
            (*entry, len(hosts_by_entry[entry]), entry in existing_entries)
            for entry in hosts_by_entry
        ),
    )

    reimported_df = worker_logs.import_sent_logs(
        spark, data_dir, store_dir=store.root.path
    )
    assert reimported_df.filter("NOT already_known").isEmpty()
    assert_same_rows(
        collect_rows(store.ledger.read()),
        [
            *existing_entries.elements(),
            *(hosts_by_entry.keys() - existing_entries.keys()),
        ],
    )
    files = read_stored_rows(data_dir, "worker_files")
    corrupt_files = (
        tuple(file.values())
        for file in files
        if parse_date_from_path(file["path"])
        and parse_json_lists(file["content"]) is None
    )
    assert_same_rows(collect_rows(store.read("quarantine/sent_logs")), corrupt_files)


def test_sent_log_entries_and_duplicate_sends_match_reference(spark, data_dir):
    hosts_by_entry = group_hosts_by_entry(data_dir)
    expected_entries = (
        (host, *entry) for entry in hosts_by_entry for host in hosts_by_entry[entry]
    )
    assert_same_rows(
        collect_rows(worker_logs.sent_log_entries(spark, data_dir)), expected_entries
    )
    expected_duplicates = (
        (*entry, len(set(hosts)), sorted(set(hosts)))
        for entry, hosts in hosts_by_entry.items()
        if len(set(hosts)) > 1
    )
    assert_same_rows(
        collect_rows(cross_worker_double_sends(spark, data_dir)), expected_duplicates
    )


def test_every_line_is_parsed_or_quarantined(spark, data_dir, store):
    logs = [
        file
        for file in read_stored_rows(data_dir, "worker_files")
        if file["path"].endswith(".log")
    ]
    lines = [
        (file["path"], line_number, line)
        for file in logs
        for line_number, line in enumerate((file["content"] or "").split("\n"), start=1)
        if line
    ]
    events_df = worker_logs.parse_send_logs(spark, data_dir, store_dir=store.root.path)
    assert_same_rows(
        collect_rows(events_df),
        (
            (*location, *event)
            for *location, line in lines
            if (event := parse_log_event(line))
        ),
    )
    quarantine_df = store.read("send_log").filter("area = 'quarantine'")
    assert_same_rows(
        collect_rows(quarantine_df, "path", "line_number", "line"),
        (row for row in lines if not parse_log_event(row[2])),
    )


def test_multi_partition_write_overwrites_log_with_single_sorted_file(spark, tmp_path):
    log_dir = tmp_path / "logs with spaces"
    literal_columns = {"campaign_id": F.lit('say "hi"'), "run_date": F.lit(RUN_DATE)}
    ledger_df = (
        spark.range(50_000)
        .select(F.concat(F.lit('é"\\]'), "id").alias("renter_id"))
        .withColumns(literal_columns)
    )
    write_sent_logs(ledger_df.limit(3), Folder(spark, str(log_dir)))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_sent_logs(ledger_df, Folder(spark, str(log_dir)))

    (path,) = Path(log_dir).iterdir()
    assert json.loads(path.read_text(encoding="utf-8")) == {
        'say "hi"': collect_values(ledger_df, "renter_id")
    }


def test_validation_uses_last_duplicate_key_and_requires_string_arrays(spark):
    # Synthetic file contents, most of them deliberately invalid.
    contents = [
        '{"a":{"k":1,"k":2},"a":["x"]}',
        '{"a":["x"],"\\u0061":7}',
        ' {"a" :\n [ "\\"", "\\\\" ] , "" : [""] } ',
        '{"a":"[\\"x\\"]"}',
        '{"a":[1]}',
        '{"a":[null]}',
        '{"a":[["x"]]}',
        '{"a":["x"]} x',
        '{"a":["x"],}',
        '{"a":["x\\',
    ]
    rows = (
        {"path": f"{file_index}_{RUN_DATE}.json", "content": content}
        for file_index, content in enumerate(contents)
    )
    files_df = table(spark, "worker_files", rows)
    states = [
        state for _, state in collect_rows(check_sent_logs(files_df), "path", "state")
    ]
    assert states == [
        "corrupt" if parse_json_lists(content) is None else "ok" for content in contents
    ]


def test_valid_140_mb_log_is_fully_parsed(spark):
    ids = F.transform(
        F.sequence(F.lit(1), F.col("id") + 14_000),
        lambda n: F.lpad(n.cast("string"), 10_000, "r"),
    )
    content = F.to_json(F.create_map(F.lit("spring"), ids)).alias("content")
    files_df = spark.range(1).select(
        F.lit(f"spring_{RUN_DATE}.json").alias("path"),
        F.lit("h").alias("host"),
        content,
    )
    assert extract_ledger_entries(parse_sent_logs(files_df)).count() == 14_000
