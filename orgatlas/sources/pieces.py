"""Assemble CSV documents from files of any size, with support for multiline fields.

Spark's CSV reader cannot both split a file and allow quoted line breaks. Here each task decodes its
split into *chunks* that end on physical line boundaries. A small file is one chunk and needs no
reassembly. For larger files, a running quote count over one metadata row per chunk identifies the
chunks that start mid-record. Their leading fragment (`lead`) is appended to the chunk where the
record began. The text is shuffled at most once, provided the fragment positions can be broadcast.
"""

import codecs
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orgatlas.functions.csv_text import Dialect, split_csv_lines, is_valid_csv
from orgatlas.operators.columns import union_by_name
from orgatlas.operators.joins import BROADCAST_ROWS, salted_join
from orgatlas.scratch import checkpoint_iteration, stage

CHUNK_BYTES = 2 << 20

_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "file_size": pa.int64(),
        "place": pa.struct({"split_start": pa.int64(), "no": pa.int32()}),
        "whole": pa.bool_(),
        "n_bytes": pa.int64(),
        "text": pa.string(),
    }
)
_CHUNK_KEY = ["path", "place"]

# File extensions that Spark's text reader decompresses automatically.
_COMPRESSED_SUFFIX = r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

_REST_OF_RECORD = r'(?:[^"\n]++|"[^"]*+"?+)*+\n?+'
# Matches the remainder of an open quoted field and the rest of its record.
_LEADING_FRAGMENT = rf'\A[^"]*+"?+{_REST_OF_RECORD}'
_FIRST_RECORD = rf"\A(?:\r?\n)*+({_REST_OF_RECORD})"

_Batches = Iterator[pa.RecordBatch]


def assemble_documents(
    lines: DataFrame, dialect: Dialect, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Assemble scanned lines into documents: `path`, `records_before`, `content` and `undecodable`.

    Each document includes its file's header. A file that cannot be decoded with the dialect's
    encoding, or that contains any malformed CSV, yields a single unreadable document.
    """
    decode_partition = partial(
        _decode_splits,
        encoding=dialect.encoding,
        newline=dialect.newline,
        piece_bytes=piece_bytes,
    )
    chunks, metrics = checkpoint_iteration(
        lines.mapInArrow(decode_partition, from_arrow_schema(_CHUNK_SCHEMA)),
        n_cut=F.count_if(~F.col("whole")),
    )
    ends_in_cr = F.col("text").endswith("\r\n") & _lacks_trailing_newline(
        F.col("n_bytes"), dialect
    )
    documents = chunks.where("whole").select(
        "path",
        F.lit(0).cast("bigint").alias("records_before"),
        # Prepend a blank line so that a second byte-order mark is not stripped like the first.
        F.when(~ends_in_cr, F.concat(F.lit("\n"), "text")).alias("content"),
        F.isnull("text").alias("undecodable"),
    )
    if not metrics["n_cut"]:
        return documents
    return documents.unionByName(_reassemble_chunks(chunks.where("NOT whole"), dialect))


def _decode_splits(
    batches: _Batches, encoding: str, newline: bytes, piece_bytes: int
) -> _Batches:
    def build_chunk(
        split: dict, chunk_index: int, raw: bytes, is_last: bool
    ) -> pa.RecordBatch:
        is_first = split["split_start"] == chunk_index == 0
        row = split | {
            "place": (split["split_start"], chunk_index),
            "whole": is_first and is_last and split["split_size"] == split["file_size"],
            "n_bytes": len(raw),
            "text": _try_decode(raw, encoding, is_first),
        }
        return pa.RecordBatch.from_pylist([row], _CHUNK_SCHEMA)

    for split, segments in groupby(
        _join_lines_by_split(batches, newline), itemgetter(0)
    ):
        buffer, chunk_index = b"", 0
        for _, segment in segments:
            if len(buffer) >= piece_bytes:
                yield build_chunk(split, chunk_index, buffer, is_last=False)
                buffer, chunk_index = b"", chunk_index + 1
            buffer += segment
        yield build_chunk(split, chunk_index, buffer, is_last=True)


def _join_lines_by_split(
    batches: _Batches, newline: bytes
) -> Iterator[tuple[dict, bytes]]:
    """Yield the metadata and concatenated lines of each input split in each batch."""
    for batch in batches:
        paths = batch["path"]
        starts = batch["split_start"]
        is_new_split = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(starts[1:], starts[:-1])
        )
        offsets = np.r_[0, np.flatnonzero(is_new_split) + 1, len(batch)]
        segments = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["line"]), newline
        )
        splits = batch.drop_columns("line").take(offsets[:-1])
        yield from zip(
            splits.to_pylist(), (segment.as_py() + newline for segment in segments)
        )


def _try_decode(raw: bytes, encoding: str, is_first: bool) -> str | None:
    """Decode strictly and strip the byte-order mark. Return None if any byte is invalid."""
    try:
        text = raw.decode(encoding)
    except UnicodeDecodeError:
        return None
    # Spark's text reader has already stripped the UTF-8 byte-order mark.
    may_have_bom = is_first and codecs.lookup(encoding).name != "utf-8"
    return text.removeprefix("﻿") if may_have_bom else text


def _lacks_trailing_newline(n_bytes: Column, dialect: Dialect) -> Column:
    """Infer a missing final newline from the file size, since the reader does not report it.

    Compressed files are excluded because they have their own integrity check.
    """
    newline_size = len(dialect.newline)
    newline_added = (n_bytes - F.col("file_size")).isin(
        newline_size, newline_size - len(codecs.BOM_UTF8)
    )
    return newline_added & ~F.col("path").rlike(_COMPRESSED_SUFFIX)


def _reassemble_chunks(chunks: DataFrame, dialect: Dialect) -> DataFrame:
    """Build the documents for files that span multiple chunks."""
    layout, metrics = checkpoint_iteration(
        _compute_chunk_layout(chunks, dialect), n_edges=F.count_if("is_edge")
    )
    boundaries = layout.where("is_edge")
    boundaries = (
        F.broadcast(boundaries) if metrics["n_edges"] <= BROADCAST_ROWS else boundaries
    )
    boundaries = stage(
        chunks.join(boundaries, _CHUNK_KEY).select(
            *_CHUNK_KEY,
            "owner",
            "lines_begun",
            F.when(
                F.col("starts_open"), F.regexp_extract("text", _LEADING_FRAGMENT, 0)
            ).alias("lead"),
            F.when(
                ~F.col("starts_open"), F.regexp_extract("text", _FIRST_RECORD, 1)
            ).alias("head"),
        )
    )
    reassembly_plan = stage(
        _plan_reassembly(layout.where("readable AND lines_begun > 0"), boundaries)
    )
    documents = (
        chunks.select(*_CHUNK_KEY, "text")
        .join(reassembly_plan, _CHUNK_KEY)
        .selectExpr(
            "path",
            "greatest(lines_before - 1, 0) AS records_before",
            r"""concat_ws('', '\n', if(lines_before > 0, header, NULL),
                      substring(text, lead_length + 1), continuation) AS content""",
            "false AS undecodable",
        )
    )
    unreadable = layout.where("NOT readable").selectExpr(
        "path", "0 AS records_before", "undecodable"
    )
    return union_by_name(documents, unreadable.distinct())


def _validate_chunk(starts_in_quotes: bool, separator: str) -> Column:
    """Validate a chunk in isolation, adding quotes to balance fields that cross its boundaries."""
    ends_in_quotes = (F.col("quotes") + int(starts_in_quotes)) % 2 == 1
    prefix = F.lit('"' if starts_in_quotes else "-\n")
    suffix = F.when(ends_in_quotes, '"').otherwise("")
    wrapped_lines = F.array(
        split_csv_lines(F.concat(prefix, "text", suffix), separator)
    )
    return F.transform(
        wrapped_lines,
        lambda lines: F.struct(
            is_valid_csv(lines).alias("well_formed"),
            (F.array_size(lines) - 1).alias("lines_begun"),
        ),
    )[0]


def _compute_chunk_layout(chunks: DataFrame, dialect: Dialect) -> DataFrame:
    """Return each chunk's position in its file and whether the file is `readable`, without the text.

    `is_edge` marks boundary chunks, whose leading fragment or header is needed by other chunks.
    """
    chunk_stats = chunks.withColumn(
        "quotes", F.expr("""octet_length(text) - octet_length(replace(text, '"'))""")
    ).select(
        *_CHUNK_KEY,
        "file_size",
        "n_bytes",
        "quotes",
        F.col("text").endswith("\r\n").alias("ends_in_cr"),
        _validate_chunk(False, dialect.separator).alias("if_closed"),
        _validate_chunk(True, dialect.separator).alias("if_open"),
    )
    ordered_window = Window.partitionBy("path").orderBy("place")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunk_stats = (
        chunk_stats.withColumn(
            "starts_open", F.zeroifnull(F.sum("quotes").over(preceding_window)) % 2 == 1
        )
        .withColumn("reading", F.expr("if(starts_open, if_open, if_closed)"))
        .select("*", "reading.*")
    )
    lacks_newline = _lacks_trailing_newline(F.sum("n_bytes").over(file_window), dialect)
    is_readable = (
        F.every("well_formed").over(file_window)
        & (F.sum("quotes").over(file_window) % 2 == 0)
        & (F.sum("lines_begun").over(file_window) > 0)
        & ~(F.last("ends_in_cr").over(file_window) & lacks_newline)
    )
    return chunk_stats.select(
        *_CHUNK_KEY,
        "starts_open",
        "lines_begun",
        F.zeroifnull(F.sum("lines_begun").over(preceding_window)).alias("lines_before"),
        F.max(F.expr("if(lines_begun > 0, place, NULL)"))
        .over(preceding_window)
        .alias("owner"),
        is_readable.alias("readable"),
        F.some(F.isnull("quotes")).over(file_window).alias("undecodable"),
    ).withColumn(
        "is_edge",
        F.expr("readable AND (starts_open OR lines_before = 0 AND lines_begun > 0)"),
    )


def _plan_reassembly(owner_chunks: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return the header, prefix length to drop and text to append for each chunk starting a record."""
    leading_fragments = F.sort_array(F.collect_list(F.struct("place", "lead")))["lead"]
    continuations = (
        boundaries.where("lead IS NOT NULL")
        .groupBy("path", F.col("owner").alias("place"))
        .agg(F.array_join(leading_fragments, "").alias("continuation"))
    )
    headers = (
        boundaries.where("head IS NOT NULL")
        .join(continuations, _CHUNK_KEY, "left")
        .selectExpr(
            "path",
            "concat_ws('', head, if(lines_begun = 1, continuation, NULL)) AS header",
        )
    )
    return (
        salted_join(
            owner_chunks.select(*_CHUNK_KEY, "lines_before"),
            headers,
            ["path"],
            ["place"],
        )
        .join(
            boundaries.selectExpr(*_CHUNK_KEY, "length(lead) AS lead_length"),
            _CHUNK_KEY,
            "left",
        )
        .join(continuations, _CHUNK_KEY, "left")
        .fillna({"lead_length": 0})
    )
