"""Detect benchmark contamination by comparing each item with sliding document windows of its size.

Matches are decided by the weighted Jaccard similarity of their shingles. A window can only reach
the threshold if it contains one of the item's highest-weighted shingles (prefix filtering;
Chaudhuri et al., 2006), so looking those up finds every leak. The Hamming distance between the two
weighted SimHashes is also reported.

The search can be restricted to a Hamming radius. Fingerprints are then split into blocks, and any
two within the radius must be close in at least one (multi-index hashing; Norouzi et al., 2012).

The benchmark is the smaller dataset, so it is sent to the tasks in bounded-size shards and matching
never shuffles the documents.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgatlas.llm.arrays import (
    KeyIndex,
    bit_masks,
    unpack_bits,
    lengths_to_offsets,
    key_change_mask,
    pack_bits,
    concat_ranges,
    parent_row_indices,
    run_offsets,
    mix64,
    slices_by_size,
    find_true_runs,
)
from orgatlas.llm.tasks import adaptive_left_join, quoted_col, store, make_text_udf
from orgatlas.llm.words import (
    classify_code_points,
    decode_code_points,
    hash_ngrams,
    hash_spans,
)
from orgatlas.parallel import ensure_min_parallelism

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, start_word: long, distance: long, similarity: double>>"
)

_WINDOWS_PER_BATCH = 1 << 14

# Weights are quantized to integers, with this many steps per nat, so that all sums are exact.
_WEIGHT_STEPS = 8


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection thresholds and benchmark shard size.

    A window leaks an item if their shingle similarity is at least `min_similarity`. Shingles are
    IDF-weighted, so shared template text counts for less. A `radius` below 64 also limits the
    Hamming distance between fingerprints, which can randomly miss edited passages. Each shard holds
    about `shard_shingles` shingles and requires one pass over the documents.
    """

    shingle_words: int = 3
    radius: int = 64
    blocks: int = 5
    min_similarity: float = 0.6
    shard_shingles: int = 1_000_000

    def block_bits(self) -> list[range]:
        """Return the bit range of each fingerprint block."""
        return [
            range(*ends)
            for ends in pairwise(64 * np.arange(self.blocks + 1) // self.blocks)
        ]

    def block_variants(self) -> list[np.ndarray]:
        """Return the XOR masks to probe per block to find all fingerprints within the radius."""
        return [
            bit_masks(bits, self.radius // self.blocks) for bits in self.block_bits()
        ]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return one row per document with its `doc_id` and `leaks` of `benchmark` (item_id, text).

    Each leak (item_id, start_word, distance, similarity) describes the window most similar to an
    item, with ties going to the earliest. Words are case-insensitive runs of letters and digits, so
    punctuation and whitespace only act as separators. Texts are never truncated, and a text shorter
    than an item is treated as a single window.

    Texts and items that are null or shorter than a shingle never match. Benchmark items are
    deduplicated. IDs are passed through and may be null or duplicated. Either input may be empty.
    """
    docs_df = ensure_min_parallelism(documents).select(
        quoted_col(id_col).alias("doc_id"),
        quoted_col(text_col).alias("text"),
        F.array().cast(_LEAKS_SCHEMA).alias("leaks"),
    )

    def append_leaks(df: DataFrame, leaks_udf: Callable[[Column], Column]) -> DataFrame:
        return df.withColumn("leaks", F.concat("leaks", leaks_udf(F.col("text"))))

    leaks_df = _apply_per_shard(docs_df, benchmark, matching, append_leaks)
    return leaks_df.select("doc_id", F.array_sort("leaks").alias("leaks"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return the documents in which `find_leaks` finds no leaks, preserving all columns."""

    def filter_clean(df: DataFrame, leaks_udf: Callable[[Column], Column]) -> DataFrame:
        return df.where(F.size(leaks_udf(quoted_col(text_col))) == 0)

    return _apply_per_shard(
        ensure_min_parallelism(documents), benchmark, matching, filter_clean
    )


class BenchmarkIndex:
    """In-memory index for finding one benchmark shard's items in batches of text."""

    def __init__(self, shingles: pa.Table, oov_weight: int, matching: MatchConfig):
        """`shingles` has a row per item and distinct shingle: item, item_id, shingle, weight, n."""
        shingles = shingles.sort_by("item").combine_chunks()
        offsets = run_offsets(shingles["item"].to_numpy())
        item = parent_row_indices(np.diff(offsets))
        hashes = shingles["shingle"].to_numpy().view(np.uint64)
        weights = shingles["weight"].to_numpy()
        counts = shingles["n"].to_numpy()
        self._matching = matching
        self._item_ids = shingles["item_id"].combine_chunks().take(offsets[:-1])
        self._sizes = np.add.reduceat(counts, offsets[:-1])
        self._totals = np.add.reduceat(weights * counts, offsets[:-1])
        self._fingerprints = pack_bits(
            np.array(
                [
                    _weighted_bit_votes(hashes[a:b], (weights[a:b] * counts[a:b])).sum(
                        axis=0
                    )
                    > 0
                    for a, b in pairwise(offsets)
                ]
            )
        )

        vocabulary, first_idx, term_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        self._terms = KeyIndex(vocabulary)
        # The last term ID represents all out-of-vocabulary (OOV) shingles for this shard.
        self._weights = np.append(weights[first_idx], oov_weight).astype(np.int32)
        self._item_terms = KeyIndex(_pack_pair_keys(item, term_ids))
        self._item_counts = counts

        if matching.radius < 64:
            self._flips = matching.block_variants()
            self._blocks = KeyIndex(
                np.concatenate(
                    [
                        self._block_keys(self._fingerprints, self._sizes, block_idx)
                        for block_idx in range(matching.blocks)
                    ]
                )
            )
        else:
            # Skip each item's lowest-weighted shingles, which together cannot reach the threshold.
            order = np.lexsort((hashes, weights, item))
            cum_weights = lengths_to_offsets((weights * counts)[order])
            cum_fraction = (
                cum_weights[1:] - cum_weights[offsets[item]]
            ) / self._totals[item]
            prefix = order[cum_fraction >= matching.min_similarity]
            self._prefix_items = item[prefix]
            self._prefixes = KeyIndex(
                _pack_pair_keys(self._sizes[item[prefix]], term_ids[prefix])
            )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks for each UTF-8 text."""
        hashes, offsets = hash_word_shingles(texts, self._matching.shingle_words)
        term_ids = np.full(len(hashes), len(self._weights) - 1)
        for query_idx, match_idx in self._terms.matches(hashes):
            term_ids[query_idx] = match_idx
        hits = [(*np.empty((3, 0), np.int64), np.empty(0))]
        for start, end, size in self._hopeful_windows(
            term_ids < len(self._weights) - 1, offsets
        ):
            fingerprints = self._window_fingerprints(hashes, term_ids, start, end)
            if self._matching.radius < 64:
                candidates = [self._close_items(fingerprints, size)]
            else:
                candidates = self._sharing_items(term_ids, start, end, size)
            for window, item in candidates:
                distance = np.bitwise_count(
                    fingerprints[window] ^ self._fingerprints[item]
                )
                similarity = self._similarities(
                    term_ids, start[window], end[window], item
                )
                is_leak = similarity >= self._matching.min_similarity
                hits.append(
                    [
                        arr[is_leak]
                        for arr in (start[window], item, distance, similarity)
                    ]
                )
        return self._best_per_item(*map(np.concatenate, zip(*hits)), offsets)

    def _hopeful_windows(
        self, in_vocab: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of candidate windows as (starts, ends, size) for each item size.

        OOV shingles have the maximum weight, so a window's in-vocabulary fraction is an upper bound
        on its similarity to any item. This prunes windows that could never pass verification.
        """
        cum_known = lengths_to_offsets(in_vocab).astype(np.int32)
        lengths = np.diff(offsets)
        for size in np.unique(self._sizes).tolist():
            min_known = max(int(self._matching.min_similarity * size), 1)
            start = np.flatnonzero(cum_known[size:] - cum_known[:-size] >= min_known)
            start = start[
                start + size <= offsets[np.searchsorted(offsets, start, "right")]
            ]
            short = np.flatnonzero((lengths < size) & (np.diff(cum_known[offsets]) > 0))
            start, end = np.append(start, offsets[short]), np.append(
                start + size, offsets[short + 1]
            )
            batch_size = max(32 * _WINDOWS_PER_BATCH // max(size, 32), 1)
            for i in range(0, len(start), batch_size):
                yield start[i : i + batch_size], end[i : i + batch_size], size

    def _window_fingerprints(
        self,
        hashes: np.ndarray,
        term_ids: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> np.ndarray:
        """Compute each window's SimHash from prefix sums of bit votes over the covered shingles."""
        order = np.argsort(start)
        disjoint_start = np.maximum(start[order], np.append(0, end[order][:-1]))
        covered = concat_ranges(disjoint_start, end[order] - disjoint_start)
        votes = np.zeros((len(covered) + 1, 64), np.int32)
        np.cumsum(
            _weighted_bit_votes(hashes[covered], self._weights[term_ids[covered]]),
            axis=0,
            out=votes[1:],
        )
        first = np.searchsorted(covered, start)
        return pack_bits(
            votes.take(first + end - start, axis=0) > votes.take(first, axis=0)
        )

    def _close_items(
        self, fingerprints: np.ndarray, size: int
    ) -> tuple[np.ndarray, ...]:
        """Return distinct (window, item) pairs within the Hamming radius for items of `size`."""
        pairs = [np.empty(0, np.uint64)]
        for block_idx, masks in enumerate(self._flips):
            probes = (
                self._block_keys(fingerprints, np.array([size]), block_idx)[:, None]
                ^ masks
            )
            for probe_idx, match_idx in self._blocks.matches(probes.ravel()):
                window = probe_idx // len(masks)
                item = match_idx % len(self._fingerprints)
                distance = np.bitwise_count(
                    fingerprints[window] ^ self._fingerprints[item]
                )
                pairs.append(
                    _pack_pair_keys(window, item)[distance <= self._matching.radius]
                )
        return np.divmod(np.unique(np.concatenate(pairs)).view(np.int64), 1 << 32)

    def _sharing_items(
        self, term_ids: np.ndarray, start: np.ndarray, end: np.ndarray, size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (window, item) pairs that pass the prefix filter for items of `size`."""
        windows = parent_row_indices(end - start)
        terms = term_ids[concat_ranges(start, end - start)]
        for query_idx, match_idx in self._prefixes.matches(
            _pack_pair_keys(np.array([size]), terms)
        ):
            pairs = np.unique(
                _pack_pair_keys(windows[query_idx], self._prefix_items[match_idx])
            )
            window, item = np.divmod(pairs.view(np.int64), 1 << 32)
            for chunk in slices_by_size((end - start)[window], 32 * _WINDOWS_PER_BATCH):
                yield window[chunk], item[chunk]

    def _similarities(
        self, term_ids: np.ndarray, start: np.ndarray, end: np.ndarray, item: np.ndarray
    ) -> np.ndarray:
        """Compute the weighted multiset Jaccard similarity of each (window, item) pair."""
        pair = parent_row_indices(end - start)
        terms = term_ids[concat_ranges(start, end - start)]
        keys, counts = np.unique(_pack_pair_keys(pair, terms), return_counts=True)
        pair, terms = np.divmod(keys.view(np.int64), 1 << 32)
        item_counts = np.zeros_like(counts)
        for query_idx, match_idx in self._item_terms.matches(
            _pack_pair_keys(item[pair], terms)
        ):
            item_counts[query_idx] = self._item_counts[match_idx]
        overlap = np.bincount(
            pair, self._weights[terms] * np.minimum(counts, item_counts), len(item)
        )
        window_weight = np.bincount(pair, self._weights[terms] * counts, len(item))
        return overlap / (window_weight + self._totals[item] - overlap)

    def _best_per_item(
        self,
        start: np.ndarray,
        item: np.ndarray,
        distance: np.ndarray,
        similarity: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.Array:
        text_idx = np.searchsorted(offsets, start, "right") - 1
        order = np.lexsort((start, -similarity, item, text_idx))
        best = order[key_change_mask(text_idx[order], item[order])]
        leaks = pa.record_batch(
            {
                "item_id": self._item_ids.take(item[best]),
                "start_word": (start - offsets[text_idx])[best],
                "distance": distance[best],
                "similarity": similarity[best],
            }
        )
        counts = np.bincount(text_idx[best], minlength=len(offsets) - 1)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), leaks.to_struct_array()
        )

    def _block_keys(
        self, fingerprints: np.ndarray, sizes: np.ndarray, block_idx: int
    ) -> np.ndarray:
        """Build a lookup key from one block of each fingerprint, salted by size and block index."""
        bits = self._matching.block_bits()[block_idx]
        block = fingerprints & ((1 << bits.stop) - (1 << bits.start))
        return block ^ mix64(_pack_pair_keys(sizes, block_idx))


def hash_word_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all `size`-word shingles and each text's offsets into them."""
    code_points, offsets = decode_code_points(texts, fold_case=True)
    starts, ends = find_true_runs(
        classify_code_points(code_points, ("L", "M", "N")).view(bool), offsets
    )
    word_offsets = np.searchsorted(starts, offsets)
    counts = np.maximum(np.diff(word_offsets) - size + 1, 0)
    hashes = hash_ngrams(hash_spans(code_points, starts, ends), size)
    return hashes[concat_ranges(word_offsets[:-1], counts)], lengths_to_offsets(counts)


def _apply_per_shard(
    df: DataFrame, benchmark: DataFrame, matching: MatchConfig, transform: Callable
) -> DataFrame:
    """Apply `transform` per shard, materializing in between so each task holds only one shard."""

    def apply_shard(df: DataFrame, shard: tuple[int, BenchmarkIndex]) -> DataFrame:
        shard_id, index = shard
        return transform(
            store(df)[0] if shard_id else df,
            make_text_udf(index.leaks, _LEAKS_SCHEMA, 1 << 21),
        )

    return reduce(apply_shard, enumerate(_iter_shard_indexes(benchmark, matching)), df)


def _iter_shard_indexes(
    benchmark: DataFrame, matching: MatchConfig
) -> Iterator[BenchmarkIndex]:
    def extract_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_word_shingles(texts, matching.shingle_words)
        return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))

    items = (
        benchmark.selectExpr("CAST(item_id AS long) AS item_id", "text")
        .distinct()
        .select(
            F.xxhash64("item_id", "text").alias("item"),
            "item_id",
            make_text_udf(extract_shingles, "array<long>")(F.col("text")).alias(
                "shingles"
            ),
        )
    )
    items, metrics = store(
        items.where("size(shingles) > 0"), n_shingles=F.sum(F.size("shingles"))
    )
    n_items = metrics["n_rows"]
    if not n_items:
        return
    occurrences = items.select(
        "item", "item_id", F.explode("shingles").alias("shingle")
    )
    counts = occurrences.groupBy("item", "item_id", "shingle").agg(
        F.count("*").alias("n")
    )
    idf = (
        F.round(_WEIGHT_STEPS * F.log1p(n_items / F.count("*")))
        .cast("int")
        .alias("weight")
    )
    weighted = adaptive_left_join(counts, counts.groupBy("shingle").agg(idf), "shingle")
    n_shards = metrics["n_shingles"] // matching.shard_shingles + 1
    for shard_id in range(n_shards):
        shingles = weighted.where(F.pmod("item", n_shards) == shard_id).toArrow()
        if len(shingles):
            yield BenchmarkIndex(
                shingles, round(_WEIGHT_STEPS * np.log1p(n_items)), matching
            )


def _weighted_bit_votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each shingle's SimHash votes: +weight for set bits and -weight for unset bits."""
    return (2 * unpack_bits(hashes).view(np.int8) - 1) * weights[:, None]


def _pack_pair_keys(high: np.ndarray, low: np.ndarray | int) -> np.ndarray:
    return (high << 32 | low).view(np.uint64)
