"""Near-duplicate detection with SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance r share a variant within ceil(r / 2) bits of both. Each
distinct fingerprint therefore emits its Hamming ball of that radius (2,081 variants for r = 3).
The variants are shuffled, and fingerprints that collide on one are verified as candidate pairs.

Variants are bundled to reduce shuffle volume. A variant's low bits determine its cell (the
grouping key), and one row represents all variants of a fingerprint in that cell: its `stem` has
the low bits already flipped, and the receiving task enumerates the remaining flips. This reduces
2,081 rows to 56. A cell too large for one task is split on more bits, down to a single variant,
whose number of fingerprints is bounded by the size of one ball.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgatlas.llm.arrays import KeyIndex, bit_masks, unpack_bits, pack_bits
from orgatlas.llm.groups import min_per_component, spanning_forest_edges
from orgatlas.llm.tasks import (
    adaptive_left_join,
    id_sort_key,
    quoted_col,
    store,
    make_text_udf,
    to_utf8_bytes,
)
from orgatlas.parallel import ensure_min_parallelism

_HASH_SEED = 42

# Number of low bits in the cell key at each split level.
_CELL_BITS = (0, *range(10, 65, 6))

_VALUES_PER_BATCH = 1 << 16


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    counts. A text shorter than a shingle is treated as one shingle, and a text that is null or
    has no words gets fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [_majority_bits(raw, shingle_words) for raw in texts.to_pylist()]
        )
        return pa.array(pack_bits(bits).view(np.int64))

    return make_text_udf(compute_fingerprints, "long")(text)


def simhash_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    Returns one row per input row, including duplicates: `doc_id`, `fingerprint` (a signed long)
    and `component_id`, the smallest id in the group. Texts are never truncated, and null and empty
    texts are duplicates of each other. Null ids sort last, so `component_id` is null only if every
    id in the group is null. Empty input returns an empty result.
    """
    grouped = _with_group_min_key(
        documents, id_col, text_col, shingle_words, max_distance
    )
    component_id = F.when(F.col("first.id") == F.col("key.id"), F.col("doc_id"))
    return grouped.select(
        "doc_id",
        "fingerprint",
        component_id.otherwise(F.col("first.id")).alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Deduplicate to exactly one row per `simhash_groups` group, preserving all columns.

    Keeps the row with the smallest id. Ties are broken by text hash, then by the other columns.
    """
    grouped = _with_group_min_key(
        documents, id_col, text_col, shingle_words, max_distance
    )
    key_counts = grouped.groupBy(
        "key", (F.col("key") == F.col("first")).alias("is_first")
    ).count()
    duplicate_keys, metrics = store(
        key_counts.where("NOT is_first OR count > 1").drop("count"),
        n_repeated=F.count_if("is_first"),
    )
    rows = documents.select(F.struct("*").alias("row"), _row_key(id_col, text_col))
    rows = adaptive_left_join(rows, duplicate_keys, "key")
    deduplicated = rows.where("is_first IS NULL").select("row")
    if metrics["n_repeated"]:
        min_row = F.min_by("row", F.to_json("row")).alias("row")
        deduplicated = deduplicated.union(
            rows.where("is_first").groupBy("key").agg(min_row).select("row")
        )
    return deduplicated.select("row.*")


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, max_cell_variants: int = 1 << 22
) -> DataFrame:
    """Return edges (a, b) between distinct `fingerprint` values within `max_distance` bits.

    The edges form the same connected components as the full set of close pairs. A task processes
    at most `max_cell_variants` variants at a time and returns a spanning forest of its verified
    pairs, so a dense cluster of near-duplicates is never materialized as all pairs.
    """
    radius = (max_distance + 1) // 2
    bundles = fingerprints.select("fingerprint", F.col("fingerprint").alias("stem"))
    assigned_bundles = []
    for prev_bits, bits in pairwise(_CELL_BITS):
        bundles = _split_bundles_by_bits(bundles, range(prev_bits, bits), radius)
        sizes = [
            sum(comb(64 - bits, k) for k in range(flips + 1))
            for flips in range(radius + 1)
        ]
        cell_loads = bundles.groupBy("cell").agg(
            F.sum(F.lit(sizes)[_remaining_bit_flips(radius)]).alias("load")
        )
        oversized_cells, metrics = store(
            cell_loads.where(F.col("load") > max_cell_variants)
        )
        if bits == 64 or not metrics["n_rows"]:
            break
        flagged_bundles, _ = store(adaptive_left_join(bundles, oversized_cells, "cell"))
        assigned_bundles.append(flagged_bundles.where("load IS NULL").drop("load"))
        bundles = flagged_bundles.where("load IS NOT NULL")
    cells = reduce(DataFrame.unionByName, assigned_bundles, bundles).groupBy(
        "cell_bits", "cell"
    )
    return cells.applyInArrow(
        lambda cell: _find_cell_links(cell, max_distance), "a long, b long"
    )


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _VALUES_PER_BATCH), np.uint64)):
        bit_counts += unpack_bits(batch).sum(axis=0, dtype=np.int32)
        n_shingles += len(batch)
    return 2 * bit_counts > n_shingles


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a sort key for a group's rows that distinguishes texts with null or duplicate ids."""
    text_hash = F.xxhash64(to_utf8_bytes(quoted_col(text_col)))
    return F.struct(
        id_sort_key(quoted_col(id_col)).alias("id"), text_hash.alias("text")
    ).alias("key")


def _with_group_min_key(
    documents: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's doc_id, fingerprint and key, with its group's minimum key as `first`."""
    rows, _ = store(
        ensure_min_parallelism(documents).select(
            quoted_col(id_col).cast("long").alias("doc_id"),
            simhash(quoted_col(text_col), shingle_words).alias("fingerprint"),
            _row_key(id_col, text_col),
        )
    )
    nodes = rows.groupBy(F.col("fingerprint").alias("node"))
    nodes, _ = store(
        nodes.agg(F.min("key").alias("value"), F.count("*").alias("n_rows"))
    )
    links = find_hamming_links(nodes.selectExpr("node AS fingerprint"), max_distance)
    min_keys = (
        nodes.join(min_per_component(nodes.drop("n_rows"), links), "node", "left")
        .where("least IS NOT NULL OR n_rows > 1")
        .selectExpr("node AS fingerprint", "coalesce(least, value) AS first")
    )
    return adaptive_left_join(rows, min_keys, "fingerprint").withColumn(
        "first", F.coalesce("first", "key")
    )


def _remaining_bit_flips(radius: int) -> Column:
    return radius - F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("stem")))


def _split_bundles_by_bits(bundles: DataFrame, bits: range, radius: int) -> DataFrame:
    """Split each bundle into one row per value that its variants take in `bits`."""
    masks = [
        bit_masks(bits, flips).view(np.int64).tolist() for flips in range(radius + 1)
    ]
    allowed_masks = F.array(*(F.lit(values).cast("array<long>") for values in masks))[
        _remaining_bit_flips(radius)
    ]
    stem = F.col("stem").bitwiseXOR(F.col("mask"))
    return bundles.select(
        "fingerprint", "stem", F.explode(allowed_masks).alias("mask")
    ).select(
        F.shiftleft(stem, 64 - bits.stop).alias("cell"),
        F.lit(bits.stop).alias("cell_bits"),
        "fingerprint",
        stem.alias("stem"),
    )


def _find_cell_links(cell: pa.Table, max_distance: int) -> pa.Table:
    """Expand a cell's variants, verify colliding pairs and reduce them to a spanning forest."""
    owners, stems = (
        cell[name].to_numpy().view(np.uint64) for name in ("fingerprint", "stem")
    )
    expand_variants = partial(
        _iter_variants, owners, stems, range(cell["cell_bits"][0].as_py(), 64)
    )
    # For an odd distance, the build side's radius is one bit smaller than the probe side's.
    build_owners, build_variants = map(
        np.concatenate, zip(*expand_variants(max_distance // 2))
    )
    index = KeyIndex(build_variants)
    a = b = np.empty(0, np.uint64)
    for probe_owners, probe_variants in expand_variants((max_distance + 1) // 2):
        for probe_idx, build_idx in index.matches(probe_variants):
            left = build_owners[build_idx]
            right = probe_owners[probe_idx]
            distance = np.bitwise_count(left ^ right)
            is_link = (distance <= max_distance) & _is_canonical_variant(
                left, right, probe_variants[probe_idx]
            )
            if is_link.any():
                a, b = spanning_forest_edges(
                    np.append(a, left[is_link]), np.append(b, right[is_link])
                )
    return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})


def _iter_variants(
    owners: np.ndarray, stems: np.ndarray, free_bits: range, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (source fingerprints, variants) batches for variants within `radius` of `owners`."""
    used_flips = np.bitwise_count(owners ^ stems)
    for flips in range(radius + 1):
        indices = np.flatnonzero(used_flips == flips)
        masks = bit_masks(free_bits, radius - flips if len(indices) else 0)
        for batch in np.array_split(
            indices, len(indices) * len(masks) // _VALUES_PER_BATCH + 1
        ):
            yield np.repeat(owners[batch], len(masks)), (
                stems[batch, None] ^ masks
            ).ravel()


def _is_canonical_variant(
    left: np.ndarray, right: np.ndarray, variant: np.ndarray
) -> np.ndarray:
    """Check whether `variant` is canonical, to deduplicate pairs that collide on many variants.

    The canonical one is the smaller fingerprint with the lower half of the differing bits flipped.
    """
    left_diff = left ^ variant
    right_diff = right ^ variant
    is_midpoint = np.bitwise_count(left_diff) == np.bitwise_count(left ^ right) // 2
    return (left < right) & is_midpoint & (left_diff < (right_diff & -right_diff))
