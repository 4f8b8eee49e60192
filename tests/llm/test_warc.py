import gzip
import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from porchlight.llm.queries import archived_pages
from porchlight.llm.warc import WebArchive, coalesce_ranges
from porchlight.sources.tables import create_parameter_df
from tests.llm.corpus import with_conflicting_columns

# Synthetic test pages, some of which mimic WARC headers and record delimiters.
PAGES = [
    (9, "http://a.example/9", "é" * 50),
    (3, "http://a.example/3", "é" * 50),
    (3, "http://a.example/3", "é" * 50),
    (None, None, "é" * 50),
    (4, "http://a.example/4", "x" * 99),
    (5, "http://a.example/5", "x" * 99),
    (6, "http://a.example/ é\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (7, "", None),
    (8, "http://a.example/8", "long " * 400_000),
]


def write(spark, output_dir, pages, **options):
    pages_df = with_conflicting_columns(
        create_parameter_df(spark, pages, "page_id long, url string, html string")
    )
    return WebArchive(spark, str(output_dir)).write(pages_df, **options)


def test_round_trip_with_revisits(spark, tmp_path):
    archive = write(spark, tmp_path, PAGES, file_bytes=1000)
    records = archive.read_records(archive.index()).collect()
    assert len(records) == len(PAGES)
    assert {
        (row.page_id, row.refers_to, row.payload_bytes)
        for row in records
        if row.record_type == "revisit"
    } == {
        (9, 3, 100),
        (None, 3, 100),
    }
    assert Counter(
        map(tuple, archive.read_pages(archive.index()).collect())
    ) == Counter((page_id, url, html or "") for page_id, url, html in PAGES)
    assert (
        archive.read_pages(
            archive.index().filter(F.col("url").endswith("/9"))
        ).collect()
        == PAGES[:1]
    )
    files = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "records").glob("*.warc.gz")
    ]
    assert len(files) > 1 and all(
        data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")
        for data in files
    )


def test_decodes_only_selected_ranges_and_detects_corruption(spark, tmp_path):
    archive = write(spark, tmp_path, PAGES[4:6])
    entry = archive.index().filter("page_id = 4").first()
    with open(tmp_path / "records" / entry.file, "r+b") as file:
        file.seek(entry.offset + 50)
        file.write(b"damage")
    assert (
        archive.read_records(archive.index().filter("page_id = 5")).first().payload
        == b"x" * 99
    )
    with pytest.raises(PythonException, match="DamagedRecord"):
        archive.read_records(archive.index()).collect()


def test_coalesces_nearby_ranges_into_one_read():
    locations = [("a", 0, 0), ("a", 0, 15), ("a", 0, 31), ("a", 1, 41), ("b", 1, 41)]
    entries = [
        dict(file=file, region=region, offset=offset, length=10)
        for file, region, offset in locations
    ]
    assert [len(group) for group in coalesce_ranges(entries, max_gap=5)] == [2, 1, 1, 1]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive = write(spark, tmp_path, [])
    assert archive.read_records(archive.index()).collect() == []


def test_job_round_trips_every_sample_page(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    payloads = {page["page_id"]: page["html"].encode() for page in pages}
    expected = [
        (page_id, len(data), hashlib.sha256(data).hexdigest())
        for page_id, data in sorted(payloads.items())
    ]
    assert (
        sorted(row[:3] for row in archived_pages(spark, sample_dir).collect())
        == expected
    )
