"""Write pages to WARC archives with revisit records, and read archives, recovering intact records from corrupt files.

Tasks stream files directly, one record at a time, on any shared file system that PyArrow supports. The search used to
resynchronize after corruption also finds the first record in a byte range, so a large archive can be read in parallel.
"""

import hashlib
import io
import logging
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rowtrail.llm.warc_format import BLANK_LINE, Gap, Record, gzip_record, scan
from rowtrail.operators.lookups import Lookup
from rowtrail.session import register_pickle_by_value
from rowtrail.sources.files import StoragePath
from rowtrail.sources.scratch import materialize

register_pickle_by_value(__name__)
log = logging.getLogger(__name__)

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x1f\x7f\s]")
GZIP_LEVEL = 3
BUFFER_BYTES = 1 << 22
ROW_BYTES = 512
ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "range_start": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveReadResult:
    """Valid ``records`` and corrupt byte ranges (``gaps``), each located by ``file``, ``offset`` and ``length``."""

    records: DataFrame
    gaps: DataFrame

    def pages(self) -> DataFrame:
        """Return responses and revisits, resolving each revisit against its original response.

        A revisit gets the original's payload columns, and its page ID as ``refers_to``. These columns are null if the
        original is missing.
        """
        payload_columns = [
            name for name in self.records.columns if name.startswith("payload")
        ]
        responses_df = self.records.where("record_type = 'response'")
        revisits_df = self.records.where("record_type = 'revisit'").drop(
            *payload_columns
        )
        originals_df = responses_df.selectExpr(
            "record_id AS original_id", "page_id AS refers_to", *payload_columns
        )
        referenced_df = originals_df.join(
            revisits_df.select("original_id").distinct(), "original_id", "left_semi"
        )
        resolved_df = Lookup.store(referenced_df.dropDuplicates(["original_id"])).join(
            revisits_df, ["original_id"], spread_by=["file", "offset"]
        )
        return responses_df.unionByName(resolved_df, allowMissingColumns=True)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return each ``file`` with its ``n_records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID (nulls last) is
    written as a response and the rest as revisits. A null ``html`` becomes an empty payload, and the header for a null
    ID or URL is omitted. Whitespace and control characters in URLs are percent-encoded. Duplicate rows are all written
    and share a record ID. Other columns are ignored, and empty input writes no files. The folder must be empty or not
    yet exist.
    """
    output_path = StoragePath(pages_df.sparkSession, folder)
    if output_path.names():
        raise FileExistsError(f"{folder} is not empty")
    output_path.make_folder()
    records_df = _with_record_ids(pages_df)
    linked_df = _find_revisits(records_df, min_revisit_bytes).join(
        records_df, ["record_id"]
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_file, output_path.qualified(), date)
    return materialize(
        linked_df.mapInArrow(write_partition, "file string, n_records long")
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    with_payloads: bool = True,
    max_record_bytes: int = 1 << 28,
    range_bytes: int = 1 << 27,
) -> ArchiveReadResult:
    """Read every file in a folder, validating gzip checksums, headers, lengths and block digests.

    Corrupt data never fails the job. Invalid bytes are quarantined as a gap with the reason in ``damage``, and reading
    resumes at the next valid gzip member or version line. A record larger than ``max_record_bytes`` also becomes a gap.
    ``payload_digest`` is the SHA-256 of the payload as read. An empty folder returns no records and no gaps.
    Files are split into ranges of ``range_bytes``, which only affects parallelism.
    """
    read_partition = partial(_read_ranges, with_payloads, max_record_bytes)
    entries_df = _plan_byte_ranges(spark, folder, range_bytes).mapInArrow(
        read_partition, from_arrow_schema(ENTRY_SCHEMA)
    )
    entries_df = _drop_nested_entries(
        materialize(entries_df if with_payloads else entries_df.drop("payload"))
    )
    gaps_df = entries_df.where("damage IS NOT NULL").select(
        "file", "offset", "length", "damage"
    )
    if n_gaps := gaps_df.count():
        log.warning("quarantined %d damaged byte ranges under %s", n_gaps, folder)
    records_df = (
        entries_df.where("damage IS NULL")
        .drop("damage")
        .withColumn("page_id", F.col("page_id").try_cast("long"))
    )
    return ArchiveReadResult(records_df, gaps_df)


def _plan_byte_ranges(spark: SparkSession, folder: str, range_bytes: int) -> DataFrame:
    """Split files into byte ranges (``path``, ``start``, ``stop``). Small files share tasks."""
    start_offsets = F.expr(
        f"explode(sequence(0L, greatest(length - 1, 0L), {range_bytes}L)) AS start"
    )
    files_df = (
        spark.read.format("binaryFile")
        .load(folder)
        .select("path", "length", start_offsets)
    )
    ranges_df = files_df.selectExpr(
        "path", "start", f"least(start + {range_bytes}L, length) AS stop"
    )
    n_ranges, n_bytes = ranges_df.selectExpr(
        "count(*)", "coalesce(sum(stop - start), 0)"
    ).first()
    n_tasks = min(
        n_ranges, n_bytes // range_bytes + spark.sparkContext.defaultParallelism
    )
    return ranges_df.repartitionByRange(max(n_tasks, 1), "path", "start")


def _drop_nested_entries(entries_df: DataFrame) -> DataFrame:
    """Drop entries nested in a record from an earlier range, such as the records of a WARC file stored as a payload."""
    keys = ["file", "range_start"]
    ranges_df = entries_df.groupBy(*keys).agg(
        F.min("offset").alias("first"), F.expr("max(offset + length) AS reach")
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("range_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps_df = ranges_df.withColumn(
        "read_until", F.max("reach").over(preceding_window)
    ).where("first < read_until")
    joined_df = Lookup.store(overlaps_df.select(*keys, "read_until")).join(
        entries_df, keys
    )
    return joined_df.where("offset >= coalesce(read_until, 0)").drop(
        "range_start", "read_until"
    )


def _with_record_ids(pages_df: DataFrame) -> DataFrame:
    """Assign each record a version 8 UUID derived from its content, so IDs are deterministic across task retries."""
    content_hash = F.sha2(F.to_json(F.struct("page_id", "url", "digest")), 256)
    record_id = F.regexp_replace(
        content_hash,
        "^(.{8})(.{4})(.{3})(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )
    payloads_df = pages_df.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    return payloads_df.withColumn("digest", F.sha2("payload", 256)).withColumn(
        "record_id", record_id
    )


def _find_revisits(records_df: DataFrame, min_bytes: int) -> Lookup:
    """Map each revisit's ``record_id`` to its ``original_id``, shuffling digests rather than payloads."""
    candidates_df = records_df.where(F.length("payload") >= min_bytes).select(
        "digest", "page_id", "record_id"
    )
    candidates_df = materialize(candidates_df)
    original_id = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id"))[
        "record_id"
    ].alias("original_id")
    duplicate_lookup = Lookup.store(
        candidates_df.groupBy("digest")
        .agg(original_id, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    linked_df = duplicate_lookup.join(
        candidates_df, ["digest"], "inner", spread_by=["record_id"]
    )
    return Lookup.store(
        linked_df.where("record_id != original_id")
        .select("record_id", "original_id")
        .distinct()
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def _write_file(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temporary file and rename it, so no task attempt publishes a partial file."""
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_row := next(rows, None)) is None:
        return
    fs, path = _resolve_filesystem(folder)
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
    n_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as output:
        for row in chain([first_row], rows):
            output.write(_encode_record(row, date))
            n_records += 1
    fs.move(temp_path, f"{path}/{file_name}")
    yield pa.record_batch({"file": [f"{folder}/{file_name}"], "n_records": [n_records]})


def _encode_record(row: dict, date: str) -> bytes:
    is_revisit = row["original_id"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": row["url"]
        and UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), row["url"]),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": row["original_id"],
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}"
    return gzip_record(
        headers,
        http_headers.encode() + BLANK_LINE + (b"" if is_revisit else row["payload"]),
        GZIP_LEVEL,
    )


def _read_ranges(
    with_payloads: bool, max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = _resolve_filesystem(byte_range["path"])
        with io.BufferedReader(fs.open_input_file(path), BUFFER_BYTES) as file:
            for entry in scan(file, max_bytes, byte_range["start"], byte_range["stop"]):
                row = (
                    entry._asdict()
                    if isinstance(entry, Gap)
                    else _decode_record(entry, with_payloads)
                )
                rows.append(
                    {
                        "file": byte_range["path"],
                        "range_start": byte_range["start"],
                        **row,
                    }
                )
                buffered_bytes += ROW_BYTES + row.get("payload_bytes", 0)
                if buffered_bytes > BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)


def _decode_record(record: Record, with_payload: bool) -> dict:
    get_header = record.headers.get
    is_http = get_header("content-type", "").startswith("application/http")
    payload = record.block.partition(BLANK_LINE)[2] if is_http else record.block
    return {
        "offset": record.offset,
        "length": record.length,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "original_id": get_header("warc-refers-to"),
        "page_id": get_header("page-id"),
        "url": get_header("warc-target-uri"),
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "payload": payload if with_payload else None,
    }
