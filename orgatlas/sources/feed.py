"""Read and write the participant feed as CSV files in a landing folder.

All files share the same listing, naming, decompression and decoding logic, regardless of size and
in both batch and streaming mode: Spark's text reader splits each file, and `pieces.py` assembles
the splits into documents.
"""

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from orgatlas.functions.csv_text import Dialect
from orgatlas.parallel import ensure_min_parallelism
from orgatlas.session import listing_defaults, small_file_defaults
from orgatlas.sources.files import FileSystem
from orgatlas.sources.pieces import CHUNK_BYTES, assemble_documents

# Matches `17.csv`, optionally compressed, or the partition folder `file_id=17`.
_FILE_ID_PATTERN = (
    r"(?:\A|/)(?:file_id=(?=[^./]*\z)|(?=[^./]*\.csv))(-?[0-9]+)(?:\.csv(?:\.\w+)?)?\z"
)
_LANDED_PART_PATTERN = r"(file_id=-?[0-9]+)[/.]part-[^/]*\z"


def land_files(files: DataFrame, folder: str, dialect: Dialect = Dialect()) -> None:
    """Write each row of `files` (file_id, content as text or bytes) to a file named by its id.

    A line terminator is appended, so even empty content produces a file that Spark can discover.
    CRLF is used because it does not mask a file that was truncated after a CR.

    Spark's writer creates a `file_id=<id>` folder per file. On a mounted file system that spawns
    three `chmod` processes per file, so tasks instead write flat `file_id=<id>.part-*` files there.
    """
    contents = ensure_min_parallelism(files.selectExpr("file_id", "string(content)"))
    line_end = "\r\n".encode(dialect.encoding)
    fs = FileSystem(files.sparkSession, folder)
    folder_uri = urlsplit(fs.uri(folder))
    if folder_uri.scheme != "file":
        contents.write.mode("append").partitionBy("file_id").text(
            folder, lineSep=line_end.decode()
        )
        return
    fs.make_folder(folder)
    write_partition = partial(
        _write_files,
        folder=Path(unquote(folder_uri.path)),
        run=uuid.uuid4().hex,
        line_end=line_end,
    )
    file_counts = contents.selectExpr("file_id", "binary(content)").mapInArrow(
        write_partition, "n_files long"
    )
    file_counts.write.format("noop").mode("append").save()


def read_files(
    spark: SparkSession,
    path: str,
    dialect: Dialect = Dialect(),
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read a file or folder through `build_feed_documents`. The path is literal, not a glob."""
    with listing_defaults(spark), small_file_defaults(spark):
        return build_feed_documents(
            _lines(spark, spark.read, path, dialect), dialect, piece_bytes
        )


def stream_lines(
    spark: SparkSession, folder: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Stream a landing folder. Each micro-batch holds complete files for `build_feed_documents`."""
    with listing_defaults(spark):
        return _lines(spark, spark.readStream, folder, dialect)


def build_feed_documents(
    lines: DataFrame, dialect: Dialect = Dialect(), piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Build CSV documents with `file_id`, `file`, `records_before`, `content` and `undecodable`.

    `file` is the path relative to the folder, and `file_id` is the id parsed from it, if any.
    A download is ordered by these two columns. A large file is split into several documents that
    repeat its header, and `records_before` counts the records in the preceding ones.
    """
    documents = assemble_documents(lines, dialect, piece_bytes)
    decoded_path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    file = F.regexp_replace(decoded_path, _LANDED_PART_PATTERN, "$1")
    file_id = F.regexp_extract(file, _FILE_ID_PATTERN, 1).try_cast("bigint")
    return documents.select(
        file_id.alias("file_id"),
        file.alias("file"),
        "records_before",
        "content",
        "undecodable",
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: Path, run: str, line_end: bytes
) -> Iterator[pa.RecordBatch]:
    """Write each file atomically, under a name that is stable across task retries."""
    task_context = TaskContext.get()
    part_counts = Counter()
    temp_path = folder / f".{run}-{task_context.taskAttemptId()}"
    for batch in batches:
        for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
            part_counts[file_id] += 1
            temp_path.write_bytes((content.as_py() or b"") + line_end)
            part_name = (
                f"part-{task_context.partitionId()}-{part_counts[file_id]}-{run[:12]}"
            )
            temp_path.replace(folder / f"file_id={file_id}.{part_name}.csv")
        yield pa.record_batch({"n_files": [len(batch)]})


def _lines(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    dialect: Dialect,
) -> DataFrame:
    """Read physical lines as bytes, along with their file and input split metadata."""
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
    lines = reader.text(
        escaped_path, lineSep=dialect.newline.decode(), recursiveFileLookup=True
    )
    depth = urlsplit(FileSystem(spark, path).uri(path)).path.rstrip("/").count("/")
    root_pattern = rf"\A[^:]+:(?://[^/]*)?+(?:/[^/]+){{{depth}}}/?"
    relative_path = F.nullif(
        F.regexp_replace("_metadata.file_path", root_pattern, ""), F.lit("")
    )
    return lines.select(
        F.coalesce(relative_path, "_metadata.file_name").alias("path"),
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_block_length").alias("split_size"),
        F.col("value").cast("binary").alias("line"),
    )
