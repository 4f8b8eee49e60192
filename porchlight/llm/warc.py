"""Read and write indexed web archives.

Writing produces WARC files and a Parquet index with the file, offset, length, URL and digest of every record. To read,
filter the index with any Spark expression and fetch the matching records. Byte ranges are sorted and nearby ranges are
coalesced into one read, so a selection costs a few large requests rather than a full scan or a request per record.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from porchlight.llm.batches import to_valid_utf8
from porchlight.llm.warc_records import RESPONSE, REVISIT, decode_record, encode_record
from porchlight.operators.skew import join_lookup
from porchlight.sources.folders import Folder
from porchlight.sources.task_files import TaskFolder, map_in_tasks

_DESCRIPTION = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()),
]
_INDEX = pa.schema(
    [
        *_DESCRIPTION,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_RECORDS = pa.schema([*_DESCRIPTION, ("payload", pa.binary())])
_ENTRIES_PER_BATCH = 4096


class WebArchive:
    """A folder of WARC files and their index, on storage accessible to both Spark and PyArrow."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        file_bytes: int = 1 << 30,
    ) -> "WebArchive":
        """Write one record per row of ``page_id``, ``url`` and ``html``. The folder must not already hold an archive.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: all rows with the smallest non-null page
        id become response records, and the rest become revisit records. Null HTML is stored as an empty payload,
        payloads are never truncated, and empty input produces an empty index. Each task attempt writes uniquely named
        files, and the index references only files from successful attempts.
        """
        records_uri = (self._folder / "records").create().uri
        capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = _write_records(
                _rows(batches),
                TaskFolder(records_uri),
                f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
                file_bytes,
            )
            while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, _INDEX)

        index = map_in_tasks(
            _mark_revisits(pages, min_revisit_bytes),
            write_files,
            from_arrow_schema(_INDEX),
        )
        (self._folder / "index").write(index)
        return self

    def index(self) -> DataFrame:
        """Return one row per record with its metadata, ``file``, ``offset`` and ``length``."""
        return self._folder.spark.read.schema(from_arrow_schema(_INDEX)).parquet(
            (self._folder / "index").path
        )

    def read_records(
        self, entries: DataFrame, max_gap: int = 1 << 16, region_bytes: int = 1 << 23
    ) -> DataFrame:
        """Fetch the records for the given index rows. All values come from the files; revisits have no ``payload``.

        Reads are coalesced for records that start in the same ``region_bytes`` region of a file and are at most
        ``max_gap`` bytes apart. URLs are percent-encoded, or ``about:blank`` if missing. A corrupt record fails the job.
        """
        records_uri = (self._folder / "records").uri

        def fetch_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            folder = TaskFolder(records_uri)
            for group in coalesce_ranges(_rows(batches), max_gap):
                start, end = (
                    group[0]["offset"],
                    group[-1]["offset"] + group[-1]["length"],
                )
                with folder.open(group[0]["file"]) as file:
                    data = memoryview(file.read_at(end - start, start))
                gzip_members = (
                    data[entry["offset"] - start :][: entry["length"]]
                    for entry in group
                )
                yield pa.RecordBatch.from_pylist(
                    [decode_record(member) for member in gzip_members], _RECORDS
                )

        ranges = entries.select(
            "file",
            F.floor(F.col("offset") / region_bytes).alias("region"),
            "offset",
            "length",
        )
        # Index rows are much smaller than their records, so set the partition count to stop AQE coalescing by size.
        num_partitions = int(
            entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sorted_ranges = ranges.repartition(
            num_partitions, "file", "region"
        ).sortWithinPartitions("file", "offset")
        return map_in_tasks(sorted_ranges, fetch_records, from_arrow_schema(_RECORDS))

    def read_pages(self, entries: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for the index rows, fetching each payload once from a response."""
        responses = self.index().where(F.col("record_type") == RESPONSE)
        locations = responses.groupBy("payload_digest").agg(
            F.min(F.struct("file", "offset", "length")).alias("place")
        )
        ranges = locations.join(
            entries.select("payload_digest").distinct(), "payload_digest"
        ).select("place.*")
        payloads = self.read_records(ranges).select(
            "payload_digest", F.col("payload").cast("string").alias("html")
        )
        pages = entries.select("page_id", "url", "payload_digest")
        return join_lookup(pages, payloads, ["payload_digest"]).select(
            "page_id", "url", "html"
        )


def coalesce_ranges(entries: Iterable[dict], max_gap: int) -> Iterator[list[dict]]:
    """Group sorted index entries so that each group can be fetched with a single range read."""
    group: list[dict] = []
    for entry in entries:
        if group:
            previous = group[-1]
            is_new_region = (entry["file"], entry["region"]) != (
                previous["file"],
                previous["region"],
            )
            if (
                is_new_region
                or entry["offset"] - previous["offset"] - previous["length"] > max_gap
            ):
                yield group
                group = []
        group.append(entry)
    if group:
        yield group


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select(
        F.col("page_id").cast("long"),
        to_valid_utf8("url").alias("url"),
        F.sha2(payload, 256).alias("payload_digest"),
        F.length(payload).cast("long").alias("payload_bytes"),
        payload.alias("payload"),
    )
    original = F.min(
        F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    ).alias("original")
    by_digest = records.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy(
        "payload_digest"
    )
    originals = (
        by_digest.agg(original, F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    revisit_columns = {
        "record_type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "refers_to": F.when(is_revisit, F.col("original.page_id")),
        "refers_to_url": F.when(is_revisit, F.col("original.url")),
        "payload": F.when(~is_revisit, F.col("payload")),
    }
    return (
        join_lookup(records, originals, ["payload_digest"], "left")
        .withColumns(revisit_columns)
        .drop("original")
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _write_records(
    pages: Iterator[dict], folder: TaskFolder, captured_at: str, file_bytes: int
) -> Iterator[dict]:
    """Write the pages to files of about ``file_bytes`` and yield their index entries."""
    for first_page in pages:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with folder.create(filename) as file:
            for page in chain([first_page], pages):
                length = file.write(encode_record(page, captured_at))
                yield page | {
                    "payload": None,
                    "file": filename,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= file_bytes:
                    break
