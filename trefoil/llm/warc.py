"""Write WARC archives with deduplicated payloads, and read archives that may be corrupt."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    length,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trefoil.llm import store
from trefoil.llm.warc_format import (
    BufferedFileView,
    Gap,
    Record,
    encode_record,
    scan_records,
    sha1_base32,
)
from trefoil.operators.relational import join_lookup
from trefoil.sources import files
from trefoil.sources.scratch import materialize

MAX_RECORD_BYTES = 1 << 29
# Larger than the typical 1 GB crawl archive, because a split file is read twice.
SPLIT_BYTES = 1 << 31
BYTES_PER_BATCH = 1 << 22
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
# Maps each column to its WARC header field. Page-ID is a custom header added by this writer.
_COLUMN_TO_HEADER = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "page-id",
}


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 3,
) -> int:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) and return the record count.

    `output_dir` must be a new directory on shared storage. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest id becomes the response record, and the rest become revisit records
    that refer to it. Each task writes one file, with one gzip member per record unless `gzip_level` is None.
    A success marker is written once all files are complete.

    Null html becomes an empty payload and a null url becomes `about:blank`. Spaces and control characters in urls
    are percent-encoded. Null ids sort lowest, and ties on id are broken by url. Duplicate rows produce duplicate
    records. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    output_dir = store.create_folder(spark, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        struct("page_id", coalesce("url", lit("about:blank")).alias("url")).alias(
            "page"
        ),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))

    # Find revisits without the payloads and join them back by page, so a common payload does not skew the join.
    digests = materialize(
        pages.where(length("payload") >= min_revisit_bytes).drop("payload")
    )
    digest_groups = digests.groupBy("digest").agg(
        F.max("page").alias("original"), count("*").alias("pages")
    )
    revisits = join_lookup(
        digests, digest_groups.where("pages > 1").drop("pages"), ["digest"], "inner"
    )
    output_df = join_lookup(
        pages, revisits.where("page != original").distinct(), ["page", "digest"]
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        if first_row := next(rows, None):
            file_name = f"part-{TaskContext.get().partitionId():07}.warc{'' if gzip_level is None else '.gz'}"
            with store.writing(f"{output_dir}/{file_name}") as archive:
                sizes = (
                    archive.write(_encode_page_record(row, date, gzip_level))
                    for row in chain([first_row], rows)
                )
                record_count = sum(1 for _ in sizes)
            yield pa.record_batch({"records": [record_count]})

    total_records = (
        output_df.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
    )
    files.write_bytes(spark, f"{output_dir}/{files.SUCCESS_MARKER}", b"")
    return total_records or 0


def read_warc(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files at or under `path`, returning one row per valid record or gap.

    A record is valid if it passes the gzip checksum, header, length and digest checks. Every row has `file`,
    `offset` and `length`. A gap (an unreadable byte range) adds only `problem`, which names the failed check, and
    reading resumes after it. A record has `record_type`, `record_id`, `refers_to`, `url`, `date`, `page_id`, the
    raw `payload`, `payload_bytes` and `payload_digest` (base32 SHA-1). If `payloads` is False, `payload` is null.

    Each task streams its files one record at a time, and files larger than `split_bytes` are split across tasks.
    A record or gzip member larger than `max_record_bytes` is reported as a gap. An empty file or directory
    produces no rows.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    splits = _pieces(
        reader.load(files.literal_path(path)), split_bytes, max_record_bytes
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with store.open_random_access(split["path"]) as file:
                for entry in scan_records(
                    BufferedFileView(file),
                    max_record_bytes,
                    split["start"],
                    split["end"],
                ):
                    buffer.append(_build_entry(split["path"], entry, payloads))
                    buffered_bytes += 1024 + buffer[-1].get("payload_bytes", 0)
                    if buffered_bytes >= BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)

    entries = splits.mapInArrow(read_partition, from_arrow_schema(_ENTRY_SCHEMA))
    return entries.withColumn("page_id", col("page_id").try_cast("long"))


def quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the `file`, `offset`, `length` and `problem` of each byte range that `read_warc` rejected."""
    return entries.where("problem IS NOT NULL").select(
        "file", "offset", "length", "problem"
    )


def resolve_revisits(entries: DataFrame) -> DataFrame:
    """Return the valid records from `read_warc`, with each revisit joined to the response it refers to.

    A revisit gets the response's payload size, digest and page id (as `refers_to_page_id`), or nulls if the
    response is missing. Its `payload` stays empty.
    """
    records = materialize(entries.where("problem IS NULL").drop("problem"))
    responses = records.where("record_type = 'response'").selectExpr(
        "record_id AS refers_to",
        "payload_bytes",
        "payload_digest",
        "page_id AS refers_to_page_id",
    )
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = join_lookup(
        revisits, responses.dropDuplicates(["refers_to"]), ["refers_to"]
    )
    return records.where("record_type != 'revisit'").unionByName(
        resolved, allowMissingColumns=True
    )


def _pieces(archives: DataFrame, split_bytes: int, max_record_bytes: int) -> DataFrame:
    """Plan the byte ranges (`path`, `start`, `end`) to read, splitting large files at valid record boundaries.

    Small files are read whole. A split may start inside a payload that contains nested WARC records. The enclosing
    record starts in an earlier split and ends later, so each boundary is the running maximum of the record end
    offsets over the splits so far.
    """

    def find_max_record_end(split: dict[str, Any]) -> int:
        start = split["start"]
        end = split["start"] + split_bytes
        if end >= split["length"]:
            return split["length"]
        with store.open_random_access(split["path"]) as file:
            entries = scan_records(BufferedFileView(file), max_record_bytes, start, end)
            return max(
                (
                    entry.offset + entry.length
                    for entry in entries
                    if isinstance(entry, Record)
                ),
                default=0,
            )

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "reach",
                pa.array(map(find_max_record_end, batch.to_pylist()), pa.int64()),
            )

    is_large = col("length") > split_bytes
    whole_files = archives.where(~is_large).selectExpr(
        "path", "0L AS start", "length AS end"
    )
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = archives.where(is_large).select(
        "path", "length", explode(starts).alias("start")
    )
    if not (num_splits := splits.count()):
        return whole_files
    scanned = materialize(
        splits.repartition(num_splits).mapInArrow(
            scan_splits, f"{splits.schema.toDDL()}, reach long"
        )
    )
    file_window = Window.partitionBy("path").orderBy("start")
    boundaries = scanned.withColumn("end", F.max("reach").over(file_window))
    aligned = boundaries.select(
        "path", lag("end", 1, 0).over(file_window).alias("start"), "end"
    ).where("start < end")
    return whole_files.unionByName(aligned.repartition(num_splits))


def _encode_page_record(
    row: dict[str, Any], date: str, gzip_level: int | None
) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, row["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, row["digest"], date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return encode_record(
        headers, http_header if original else http_header + payload, gzip_level
    )


def _record_id(page: dict[str, Any], digest: bytes, date: str) -> str:
    """Build a deterministic record id, so other tasks can derive it when writing revisits."""
    name = f"{page['url']} {page['page_id']} {date} {digest.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict[str, Any]) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), page["url"])


def _build_entry(uri: str, entry: Record | Gap, payloads: bool) -> dict[str, Any]:
    row = {"file": uri, "offset": entry.offset, "length": entry.length}
    if isinstance(entry, Gap):
        return row | {"problem": entry.problem}
    row |= {
        column: entry.headers.get(field) for column, field in _COLUMN_TO_HEADER.items()
    }
    return row | {
        "payload_bytes": len(entry.payload),
        "payload_digest": sha1_base32(entry.payload),
        "payload": entry.payload if payloads else None,
    }
