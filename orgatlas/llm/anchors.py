"""Anchors: content-defined keys for matching identical substrings regardless of position.

A window's anchor is the minimum hash of its substrings of a fixed, shorter length (a minimizer;
Roberts et al., 2004). Equal windows have equal anchors, so a window whose anchor occurs once in the
corpus is guaranteed to be unique. Adjacent windows usually share an anchor and form one fragment.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgatlas.llm.arrays import (
    GOLDEN_RATIO_64,
    key_change_mask,
    pack_binary_array,
    concat_ranges,
    run_offsets,
    mix64,
    unpack_binary_array,
)
from orgatlas.llm.tasks import Batches
from orgatlas.parallel import get_shuffle_partitions

MAX_FRAGMENT_WINDOWS = 255

_BLOCK_BYTES = 1 << 16
_BUCKET_BYTES = 8 << 20
_RECORDS_PER_BATCH = 1 << 19

# Shuffle record for a fragment. The anchor's high 32 bits select the bucket; the low 32 are `key`.
_RECORD_DTYPE = np.dtype(
    [("key", "<u4"), ("n_windows", "u1"), ("start", "<u4"), ("handle", "<i8")]
)


class Fragments(NamedTuple):
    """Runs of windows that share an anchor, with their text index, start byte and window count."""

    text_no: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray


def iter_fragments(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> Iterator[Fragments]:
    """Yield fragments block by block, covering each `width`-byte window of the texts once."""
    anchor_bytes = max(1, width * 9 // 16)
    for block_start in range(0, len(data) - width + 1, _BLOCK_BYTES):
        block = data[block_start : block_start + _BLOCK_BYTES + width - 1].astype(
            np.uint64
        )
        hashes = mix64(_sliding_reduce(block, anchor_bytes, _combine_hashes))
        anchors = _sliding_reduce(
            hashes, width - anchor_bytes + 1, lambda a, b, _: np.minimum(a, b)
        )

        # Also split runs at the start of each text and at the first window that crosses its end.
        is_run_start = key_change_mask(anchors)
        local_offsets = (
            offsets[
                slice(
                    *np.searchsorted(offsets, [block_start, block_start + len(block)])
                )
            ]
            - block_start
        )
        splits = np.append(local_offsets, local_offsets - width + 1)
        is_run_start[splits[(splits >= 0) & (splits < len(is_run_start))]] = True
        starts, sizes = _split_long_runs(is_run_start)

        text_no = np.searchsorted(offsets, starts + block_start, "right") - 1
        in_bounds = starts + block_start + width <= offsets[text_no + 1]
        text_no = text_no[in_bounds]
        starts = starts[in_bounds]
        starts_in_text = starts + block_start - offsets[text_no]
        yield Fragments(
            text_no, starts_in_text, sizes[in_bounds], mix64(anchors[starts])
        )


def find_shared_fragments(texts: DataFrame, width: int) -> DataFrame:
    """Return (handle, start, end) for fragments of `texts` (handle, text) with a repeated anchor.

    Only hashes and positions are shuffled, packed by bucket. Hash collisions can cause false
    positives but never false negatives.
    """
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_buckets = max(
        n_bytes // _BUCKET_BYTES, 2 * get_shuffle_partitions(texts.sparkSession)
    )

    def build_shuffle_batches(batches: Batches) -> Batches:
        pending, n_pending = [], 0
        for batch in batches:
            handles = batch["handle"].to_numpy()
            for fragments in iter_fragments(*unpack_binary_array(batch["text"]), width):
                pending.append((handles[fragments.text_no], *fragments[1:]))
                n_pending += len(fragments.start)
                if n_pending >= _RECORDS_PER_BATCH:
                    yield _partition_fragments(
                        *map(np.concatenate, zip(*pending)), n_buckets
                    )
                    pending, n_pending = [], 0
        if n_pending:
            yield _partition_fragments(*map(np.concatenate, zip(*pending)), n_buckets)

    # Buckets depend on which texts are batched together, so sort to make retries deterministic.
    sorted_texts = texts.select("handle", "text").sortWithinPartitions("handle", "text")
    buckets = sorted_texts.mapInArrow(
        build_shuffle_batches, "bucket long, records binary"
    ).groupBy("bucket")
    return buckets.applyInArrow(
        _find_repeated_records, "handle long, start long, end long"
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly doubling the covered span."""
    span = 1
    while span < width:
        shift = min(span, width - span)
        values = combine(values[:-shift], values[shift:], span)
        span += shift
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray, length: int) -> np.ndarray:
    return first * pow(GOLDEN_RATIO_64, length, 1 << 64) + second


def _split_long_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and sizes, splitting the oversized runs that periodic text produces."""
    starts = np.flatnonzero(is_run_start)
    n_chunks = -(-np.diff(starts, append=len(is_run_start)) // MAX_FRAGMENT_WINDOWS)
    starts = np.repeat(starts, n_chunks) + MAX_FRAGMENT_WINDOWS * concat_ranges(
        0, n_chunks
    )
    return starts, np.diff(starts, append=len(is_run_start))


def _partition_fragments(
    handle: np.ndarray,
    start: np.ndarray,
    n_windows: np.ndarray,
    anchor: np.ndarray,
    n_buckets: int,
) -> pa.RecordBatch:
    """Pack fragments by bucket, sending only one representative per anchor to the anchor's bucket.

    Fragments that share an anchor within this batch are already known duplicates. They go to a
    bucket salted with the first one's text handle, which spreads a hot anchor over all buckets.
    """
    _, first, group_ids, counts = np.unique(
        anchor, return_index=True, return_inverse=True, return_counts=True
    )
    duplicates = np.flatnonzero(counts[group_ids] > 1)
    representatives = np.sort(first)
    salted_anchors = mix64(
        anchor[duplicates] + handle[first[group_ids[duplicates]]].view(np.uint64)
    )
    bucket = (np.append(anchor[representatives], salted_anchors) >> 32) % n_buckets
    order = np.argsort(bucket.astype(np.min_scalar_type(n_buckets)), kind="stable")
    bucket = bucket[order].view(np.int64)
    indices = np.append(representatives, duplicates)[order]
    columns = (anchor, n_windows, start, handle)
    records = np.rec.fromarrays([column[indices] for column in columns], _RECORD_DTYPE)
    offsets = run_offsets(bucket)
    return pa.record_batch(
        {"bucket": bucket[offsets[:-1]], "records": pack_binary_array(records, offsets)}
    )


def _find_repeated_records(bucket: pa.Table) -> pa.Table:
    records = unpack_binary_array(bucket["records"].combine_chunks())[0].view(
        _RECORD_DTYPE
    )
    packed_keys = np.sort(
        records["key"].astype(np.uint64) << 32 | np.arange(len(records), dtype="u8")
    )
    is_run_start = key_change_mask(packed_keys >> 32)
    duplicates = records[
        packed_keys[~(is_run_start & np.append(is_run_start[1:], True))].astype(
            np.uint32
        )
    ]
    start = duplicates["start"].astype(np.int64)
    return pa.table(
        {
            "handle": np.ascontiguousarray(duplicates["handle"]),
            "start": start,
            "end": start + duplicates["n_windows"],
        }
    )
