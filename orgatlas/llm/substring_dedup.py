"""Exact substring deduplication against earlier documents, using sharded suffix arrays.

Comparing all pairs of shards would be quadratic in corpus size, so the text is sharded by content
instead of by document:

1. Text whose anchors occur only once is filtered out, as it cannot be a duplicate (`anchors.py`).
2. The remaining fragments are ordered by anchor, then by document, and split into equal-sized
   shards. This avoids skew: a passage shared by a third of the corpus simply spans many shards.
3. Each shard's suffix array and longest common prefix (LCP) array group its identical windows. A
   window is a duplicate if its group contains a document with a smaller id.
4. Only a shard's first and last anchors can span other shards. Their distinct strings are emitted
   as sorted runs and merged by binary search. Strings that occur with a smaller id in another
   shard are joined back to their source shard.

Hashes are used only to route text; duplicates are always confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orgatlas.llm.anchors import (
    MAX_FRAGMENT_WINDOWS,
    iter_fragments,
    find_shared_fragments,
)
from orgatlas.llm.arrays import (
    lengths_to_offsets,
    key_change_mask,
    pack_binary_array,
    concat_ranges,
    parent_row_indices,
    run_offsets,
    slices_by_size,
    find_true_runs,
    unpack_binary_array,
)
from orgatlas.llm.suffix_array import (
    MAX_BYTES,
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)
from orgatlas.llm.tasks import (
    MAX_ID,
    Batches,
    id_sort_key,
    quoted_col,
    store,
    to_utf8_bytes,
)
from orgatlas.parallel import ensure_min_parallelism

# A run of windows [`start`, `end`) in the text identified by `owner` and `text_hash`.
_WINDOWS_SCHEMA = "owner long, text_hash long, start long, end long"

# A shard emits three record types: duplicate runs (`end` set), fragments that need a cross-shard
# check (string ids in `strings`), and one row per distinct `string` to check (`content` set).
_FINDINGS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("shard", "owner", "text_hash", "start", "end", "string"), pa.int64()
        ),
        "strings": pa.list_(pa.int64()),
        "content": pa.binary(),
    }
)

_STRINGS_PER_MERGE = 200_000


def remove_repeated_substrings(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 50,
    shard_bytes: int = 1 << 19,
) -> DataFrame:
    """Remove substrings of at least `min_bytes` that also occur in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_bytes` (the UTF-8 length), `removed` (the maximal
    removed ranges, as start and exclusive end) and `kept` (the remaining bytes). A range may split
    a multi-byte character. Substrings are matched on the original input and never span documents.

    Null text is treated as empty, and texts are never truncated. Repeats within a text or between
    rows with the same id, such as duplicate rows, are not removed. Null ids sort last. Empty input
    returns an empty result. `shard_bytes` does not affect the result.
    """
    if (
        min_bytes < 1
        or not 0 < shard_bytes <= MAX_BYTES - min_bytes - MAX_FRAGMENT_WINDOWS
    ):
        raise ValueError(
            "min_bytes and shard_bytes must be positive, and together under 2 MiB"
        )
    doc_id = quoted_col(id_col).cast("long")
    text = to_utf8_bytes(quoted_col(text_col))
    texts = ensure_min_parallelism(documents).select(
        doc_id.alias("doc_id"),
        id_sort_key(doc_id).alias("owner"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    passages, _ = store(_find_candidate_passages(texts, min_bytes))
    repeated_windows = _find_repeated_windows(passages, min_bytes, shard_bytes)
    join_keys = ["owner", "text_hash"]
    texts_with_runs = texts.join(
        _group_runs_by_text(repeated_windows, join_keys), join_keys, "left"
    ).drop(*join_keys)
    return texts_with_runs.mapInArrow(
        partial(_remove_covered_bytes, width=min_bytes),
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _find_candidate_passages(texts: DataFrame, width: int) -> DataFrame:
    """Return the maximal passages that may be duplicates, with their starting byte offsets."""
    texts = texts.withColumn("handle", F.coalesce("doc_id", "text_hash"))

    def extract_passages(batches: Batches) -> Batches:
        for batch in _split_batches(batches):
            data, offsets = unpack_binary_array(batch["text"])
            row, start, end = _covered_byte_ranges(batch["runs"], offsets, width)
            contents = [
                data[a:b].tobytes()
                for a, b in zip(offsets[row] + start, offsets[row] + end)
            ]
            passages = batch.select(["owner", "text_hash"]).take(row)
            passages = passages.append_column("start", pa.array(start))
            yield passages.append_column("text", pa.array(contents, pa.binary()))

    texts_with_runs = texts.join(
        _group_runs_by_text(find_shared_fragments(texts, width), ["handle"]), "handle"
    )
    return texts_with_runs.mapInArrow(
        extract_passages, "owner long, text_hash long, start long, text binary"
    )


def _find_repeated_windows(
    passages: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    """Find runs of windows that also occur with a smaller owner id, within or across shards."""

    def search_partition(batches: Batches) -> Batches:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, shard in enumerate(
            _iter_shards(batches, shard_bytes), first_shard_id
        ):
            for columns in _search_shard(shard, width):
                n_rows = len(columns["owner"])
                null_columns = {
                    field.name: pa.nulls(n_rows, field.type)
                    for field in _FINDINGS_SCHEMA
                }
                yield pa.record_batch(
                    null_columns | columns | {"shard": np.full(n_rows, shard_id)}
                )

    partition_cols = ["anchor", "owner", "text_hash", "start"]
    findings = (
        passages.mapInArrow(
            partial(_extract_fragments, width=width),
            "owner long, text_hash long, start long, anchor long, text binary",
        )
        .repartitionByRange(*partition_cols)
        .sortWithinPartitions("anchor")
        .mapInArrow(search_partition, from_arrow_schema(_FINDINGS_SCHEMA))
    )
    findings, metrics = store(findings, n_open=F.count("content"))
    merge_bucket = F.pmod(
        F.xxhash64("content"), metrics["n_open"] // _STRINGS_PER_MERGE + 1
    )
    duplicate_strings = (
        findings.where("content IS NOT NULL")
        .select(merge_bucket.alias("share"), "shard", "string", "owner", "content")
        .groupBy("share")
        .applyInArrow(
            lambda strings: _merge_shards(strings, width), "shard long, string long"
        )
    )
    unresolved = findings.where("strings IS NOT NULL").drop("end", "string", "content")
    cross_shard = unresolved.groupBy("shard").cogroup(
        duplicate_strings.groupBy("shard")
    )
    cross_shard = cross_shard.applyInArrow(
        lambda left, right: _cross_shard_duplicate_runs(left, right, width),
        _WINDOWS_SCHEMA,
    )
    return (
        findings.where("end IS NOT NULL").select(cross_shard.columns).union(cross_shard)
    )


def _extract_fragments(batches: Batches, width: int) -> Batches:
    for batch in batches:
        data, offsets = unpack_binary_array(batch["text"])
        for fragments in iter_fragments(data, offsets, width):
            lengths = fragments.n_windows + width - 1
            content = data[
                concat_ranges(offsets[fragments.text_no] + fragments.start, lengths)
            ]
            yield pa.record_batch(
                {
                    "owner": batch["owner"].take(fragments.text_no),
                    "text_hash": batch["text_hash"].take(fragments.text_no),
                    "start": batch["start"].to_numpy()[fragments.text_no]
                    + fragments.start,
                    "anchor": fragments.anchor.view(np.int64),
                    "text": pack_binary_array(content, lengths_to_offsets(lengths)),
                }
            )


def _iter_shards(batches: Batches, shard_bytes: int) -> Batches:
    """Group consecutive fragments into shards of about `shard_bytes` bytes."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        shards = [
            rows[part] for part in slices_by_size(_text_byte_lengths(rows), shard_bytes)
        ]
        yield from shards[:-1]
        remainder = shards[-1:]
    yield from remainder


def _search_shard(shard: pa.RecordBatch, width: int) -> Iterator[dict]:
    """Search a shard for duplicates, yielding columns for each `_FINDINGS_SCHEMA` record type."""
    encoded = shard["text"].dictionary_encode()
    data, offsets = unpack_binary_array(encoded.dictionary)
    suffix_array = build_suffix_array(data)
    string_id_at = np.empty(len(data), np.int64)
    string_id_at[suffix_array] = np.cumsum(
        build_lcp_array(data, suffix_array, width) < width
    )

    n_windows = _text_byte_lengths(shard) - width + 1
    row = parent_row_indices(n_windows)
    positions = concat_ranges(offsets[encoded.indices.to_numpy()], n_windows)
    string_ids = string_id_at[positions]
    owners = shard["owner"].to_numpy()[row]
    is_duplicate = _has_smaller_owner(string_ids, owners)
    yield _build_window_runs(shard, n_windows, is_duplicate, width)

    anchors = shard["anchor"].to_numpy()
    unresolved = np.flatnonzero(~is_duplicate & np.isin(anchors, anchors[[0, -1]])[row])
    unresolved_rows = np.unique(row[unresolved])
    locations = {
        name: shard[name].take(unresolved_rows)
        for name in ("owner", "text_hash", "start")
    }
    yield locations | {
        "strings": pa.ListArray.from_arrays(
            lengths_to_offsets(n_windows), string_ids
        ).take(unresolved_rows)
    }

    distinct_idx = unresolved[np.unique(string_ids[unresolved], return_index=True)[1]]
    content = data[positions[distinct_idx, None] + np.arange(width)].ravel()
    packed = pack_binary_array(content, width * np.arange(len(distinct_idx) + 1))
    yield {
        "owner": owners[distinct_idx],
        "string": string_ids[distinct_idx],
        "content": packed,
    }


def _merge_shards(strings: pa.Table, width: int) -> pa.Table:
    """Merge the shards' sorted runs and return strings with a smaller owner in another shard."""
    strings = strings.sort_by([("shard", "ascending"), ("string", "ascending")])
    contents = unpack_binary_array(strings["content"].combine_chunks())[0].view(
        f"S{width}"
    )
    order = merge_sorted_runs(contents)
    merged_ids = parent_row_indices(np.diff(run_offsets(contents[order])))
    duplicate_idx = order[
        _has_smaller_owner(merged_ids, strings["owner"].to_numpy()[order])
    ]
    return strings.select(["shard", "string"]).take(duplicate_idx)


def _cross_shard_duplicate_runs(
    unresolved: pa.Table, duplicates: pa.Table, width: int
) -> pa.Table:
    string_ids = unresolved["strings"].combine_chunks()
    is_duplicate = np.isin(string_ids.flatten(), duplicates["string"])
    return pa.table(
        _build_window_runs(
            unresolved, string_ids.value_lengths().to_numpy(), is_duplicate, width
        )
    )


def _build_window_runs(
    fragments: pa.RecordBatch | pa.Table,
    n_windows: np.ndarray,
    mask: np.ndarray,
    width: int,
) -> dict:
    """Build `_WINDOWS_SCHEMA` columns covering the fragment windows selected by `mask`.

    Runs with adjacent or overlapping bytes are merged, so even periodic text produces few runs.
    """
    offsets = lengths_to_offsets(n_windows)
    start, end = find_true_runs(mask, offsets)
    row = np.searchsorted(offsets, start, "right") - 1
    is_run_start = key_change_mask(row) | (start - np.roll(end, 1) >= width)
    row, start, end = (
        row[is_run_start],
        start[is_run_start],
        end[np.roll(is_run_start, -1)],
    )
    shift = fragments["start"].to_numpy()[row] - offsets[row]
    key_columns = {name: fragments[name].take(row) for name in ("owner", "text_hash")}
    return key_columns | {"start": start + shift, "end": end + shift}


def _has_smaller_owner(string_ids: np.ndarray, owners: np.ndarray) -> np.ndarray:
    min_owner = np.full(string_ids.max() + 1, MAX_ID)
    np.minimum.at(min_owner, string_ids, owners)
    return min_owner[string_ids] < owners


def _group_runs_by_text(windows: DataFrame, keys: list[str]) -> DataFrame:
    """Collect each text's window `runs`, with start and length packed into one long."""
    packed = F.shiftleft("start", 32).bitwiseOR(F.col("end") - F.col("start"))
    return windows.groupBy(*keys).agg(F.collect_set(packed).alias("runs"))


def _covered_byte_ranges(
    runs: pa.ListArray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start and end of each maximal byte range covered by the window runs."""
    row = parent_row_indices(runs.value_lengths().fill_null(0).to_numpy())
    packed = runs.flatten().to_numpy()
    start, n_windows = np.divmod(packed, 1 << 32)
    end = np.minimum(start + n_windows + width - 1, np.diff(offsets)[row])
    # Texts that share an id receive each other's candidate runs, which may be out of bounds.
    in_bounds = start < end
    starts, ends = (
        np.sort((row << 32 | position)[in_bounds]) for position in (start, end)
    )
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.append(starts[:1], starts[gaps + 1])
    ends = np.append(ends[gaps], ends[-1:])
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _remove_covered_bytes(batches: Batches, width: int) -> Batches:
    for batch in _split_batches(batches):
        data, offsets = unpack_binary_array(batch["text"])
        row, start, end = _covered_byte_ranges(batch["runs"], offsets, width)
        boundaries = np.column_stack([start, end]) + offsets[row, None]
        segment_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_offsets = lengths_to_offsets(np.bincount(row, minlength=len(batch)))
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": pack_binary_array(
                    retained_bytes,
                    offsets - lengths_to_offsets(end - start)[span_offsets],
                ),
            }
        )


def _split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[part] for part in slices_by_size(_text_byte_lengths(batch), 1 << 22)
        )


def _text_byte_lengths(batch: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(batch["text"]).to_numpy()
