"""Write web pages as WARC archives, and read archives back with recovery from corrupt records.

Tasks open the files directly through pyarrow, so the folder must be accessible to both Spark and
pyarrow: a shared mount, HDFS or an object store.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, count
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orgatlas.llm.tasks import (
    Batches,
    adaptive_left_join,
    id_sort_key,
    quoted_col,
    store,
    to_utf8_bytes,
)
from orgatlas.llm.warc_records import Segment, encode_record, scan_archive
from orgatlas.parallel import get_shuffle_partitions
from orgatlas.sources.files import FileSystem

PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_IN_PROGRESS_SUFFIX = ".open"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_BYTES_PER_TASK = 128 << 20

_SEGMENT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 100,
    file_bytes: int = 256 << 20,
    compress: bool = True,
    crawled_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to a new folder and return a manifest: path, n_records, n_bytes.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest id becomes
    a response record and the others become revisit records that refer to it. A task rolls over to
    a new file after `file_bytes`. Files are named `*.open` until all tasks finish, so output from
    failed or duplicate task attempts is never committed.

    Null html is written as an empty payload, payloads are never truncated, and a null url becomes
    a URN. Null ids sort last. Rows that tie for the smallest id, such as duplicate rows, are all
    responses. Empty input produces an empty folder.
    """
    fs = FileSystem(pages.sparkSession, folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    fs.make_folder(folder)
    folder_uri = fs.uri(folder)
    date = (
        (crawled_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    df = pages.select(
        quoted_col(id_col).cast("long").alias("page_id"),
        id_sort_key(quoted_col(id_col)).alias("order"),
        to_utf8_bytes(quoted_col(url_col)).alias("url"),
        to_utf8_bytes(quoted_col(html_col)).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    by_digest = df.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    by_digest = by_digest.agg(
        F.min("order").alias("first"), F.max("order").alias("last")
    )
    df = adaptive_left_join(df, by_digest.where("first < last").drop("last"), "digest")

    def write_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        records = (
            encode_record(*_build_page_record(date, **row), compress) for row in rows
        )
        yield from _write_files(
            records, folder_uri, ".warc.gz" if compress else ".warc", file_bytes
        )

    manifest, _ = store(
        df.mapInArrow(write_partition, "path string, n_records long, n_bytes long")
    )
    return store(manifest.mapInArrow(_commit_files, manifest.schema))[0]


def read_archives(
    spark: SparkSession,
    folder: str,
    max_record_bytes: int = 1 << 30,
    split_bytes: int = 512 << 20,
) -> DataFrame:
    """Read the records and corrupt byte ranges of all `.warc` and `.warc.gz` files under a folder.

    Each row has a `path`, `offset` and `length`. A valid record has `fields`, keyed by lowercase
    name, and a `payload`. A corrupt range instead has a `problem` naming the failed check: gzip
    member, version line, header, length or block digest. Tasks stream one record at a time.

    Files are distributed across tasks in splits of `split_bytes`. A scan starting mid-file cannot
    distinguish a real record from one embedded in a payload, so each split starts where a pre-scan
    of the preceding splits ended.
    """
    listing = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes)))
    splits = listing.select(
        F.col("_metadata.file_path").alias("path"), "length", starts.alias("start")
    )
    splits, metrics = store(
        splits.withColumn("stop", F.least(F.col("start") + split_bytes, "length")),
        size=F.expr("coalesce(sum(stop - start), 0)"),
        n_cuts=F.expr("count_if(start > 0)"),
    )
    n_tasks = max(metrics["size"] // _BYTES_PER_TASK, get_shuffle_partitions(spark))
    n_tasks = max(min(n_tasks, metrics["n_rows"]), 1)

    def scan_split(split: dict) -> Iterator[Segment]:
        fs, path = _resolve_filesystem(split["path"])
        with fs.open_input_file(path) as raw:
            file = io.BufferedReader(raw, _BUFFER_BYTES)
            yield from scan_archive(
                file, max_record_bytes, split["start"], split["stop"]
            )

    def find_end_offset(split: dict) -> int:
        segments = scan_split(split) if split["stop"] < split["length"] else ()
        return max((segment.offset + segment.length for segment in segments), default=0)

    def prescan_splits(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "reached", pa.array(map(find_end_offset, batch.to_pylist()))
            )

    def read_splits(batches: Batches) -> Batches:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _segments_to_batches(split["path"], scan_split(split))

    if metrics["n_cuts"]:
        scanned = splits.repartition(n_tasks).mapInArrow(
            prescan_splits, f"{splits.schema.toDDL()}, reached long"
        )
        file_window = Window.partitionBy("path").orderBy("stop")
        preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
        splits, _ = store(
            scanned.withColumn("start", F.zeroifnull(F.max("reached").over(preceding)))
        )
    return splits.repartition(n_tasks).mapInArrow(
        read_splits, from_arrow_schema(_SEGMENT_SCHEMA)
    )


def catalogue_pages(segments: DataFrame, quarantine: str) -> DataFrame:
    """List the pages in `read_archives` output and append corrupt ranges to the `quarantine` table.

    Each page has page_id, payload_bytes and payload_digest (both of the full payload, as read),
    record_type, refers_to (the page id of a revisit's response) and url. If a revisit's response is
    missing, the columns derived from that response are null.
    """
    fields = F.col("fields")
    summaries, _ = store(
        segments.select(
            *(name for name in segments.columns if name not in ("fields", "payload")),
            fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            fields["warc-target-uri"].alias("url"),
            fields["warc-record-id"].alias("record_id"),
            fields["warc-refers-to"].alias("original_id"),
        )
    )
    corrupt = summaries.where("problem IS NOT NULL").select(
        "path", "offset", "length", "problem"
    )
    corrupt.write.mode("append").parquet(quarantine)

    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    ]
    responses = summaries.where("record_type = 'response'")
    revisits = summaries.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    originals = responses.selectExpr(
        "record_id AS original_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    ).join(revisits.select("original_id").distinct(), "original_id")
    revisits = adaptive_left_join(revisits, originals.distinct(), "original_id")
    responses = responses.withColumn("refers_to", F.lit(None).cast("long"))
    return responses.select(columns).union(revisits.select(columns))


def _build_page_record(
    date: str,
    page_id: int | None,
    order: int,
    url: bytes,
    payload: bytes,
    digest: bytes,
    first: int | None,
) -> tuple[dict[str, str], bytes]:
    """Build the WARC header fields and content block for a page.

    Record ids are derived from the id and payload, so a revisit can compute its response's id.
    """

    def make_record_id(sort_key: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{sort_key}:{digest.hex()}').urn}>"

    is_revisit = first is not None and first < order
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(order),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=")
        or f"urn:page:{order}",
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields[PAGE_ID_FIELD] = str(page_id)
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(first),
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    return fields, http_headers if is_revisit else http_headers + payload


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a pyarrow file system and path."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), unquote(re.sub("^file:(//)?", "", uri))
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_files(
    records: Iterator[bytes], folder_uri: str, suffix: str, file_bytes: int
) -> Batches:
    fs, folder = _resolve_filesystem(folder_uri)
    task = TaskContext.get()
    for file_no, first_record in zip(count(), records):
        name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{file_no:03d}{suffix}"
        n_records = n_bytes = 0
        temp_path = f"{folder}/{name}{_IN_PROGRESS_SUFFIX}"
        with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
            for record in chain([first_record], records):
                n_records, n_bytes = n_records + 1, n_bytes + file.write(record)
                if n_bytes >= file_bytes:
                    break
        entry = {
            "path": f"{folder_uri}/{name}",
            "n_records": n_records,
            "n_bytes": n_bytes,
        }
        yield pa.RecordBatch.from_pylist([entry])


def _commit_files(batches: Batches) -> Batches:
    """Rename the files of successful tasks to their final paths. This is idempotent."""
    for batch in batches:
        for fs, path in map(_resolve_filesystem, batch["path"].to_pylist()):
            if fs.get_file_info(path).type == pyarrow.fs.FileType.NotFound:
                fs.move(path + _IN_PROGRESS_SUFFIX, path)
        yield batch


def _segments_to_batches(path: str, segments: Iterator[Segment]) -> Batches:
    rows, n_bytes = [], 0
    for offset, length, record, problem in segments:
        rows.append(
            {"path": path, "offset": offset, "length": length, "problem": problem}
        )
        if record:
            rows[-1] |= {
                "fields": list(record.fields.items()),
                "payload": record.payload,
            }
        n_bytes += 1024 + len(rows[-1].get("payload", b""))
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)
