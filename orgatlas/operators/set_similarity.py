"""Jaccard similarity self-join: MinHash LSH generates candidates, which are verified exactly.

Sets share a bucket if all MinHash values in a band match. Frequent tokens skew some buckets, so
prefix filtering splits each into sub-buckets by its sets' rarest tokens. This loses no pairs, since
two similar sets must share a token among their rarest few (Chaudhuri et al., ICDE 2006).

The remaining false positives grow quadratically with the input, so they are never shuffled as
pairs. Each set carries a bitmap of its tokens, and a task emits a pair only if it passes the bitmap
filter, which also has no false negatives (Sandes et al., Inf. Syst. 2020).
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgatlas.functions.numbers import ceil_div
from orgatlas.parallel import get_shuffle_partitions
from orgatlas.scratch import stage

NUM_BANDS = 64
# False negative rate for a pair exactly at the threshold. It falls quickly as similarity rises.
MISS_RATE = 0.025

# Members per tile when cross-joining two groups; a tile pair yields at most a million rows.
TILE_SIZE = 1_000

# Number of tokens ranked by frequency. The rest sort before them, by value: any consistent
# ordering finds the same pairs.
RANKED_TOKENS = 200_000
# If a token occurs in more sets than this, its buckets are salted across several routing keys.
SETS_PER_ROUTE = 250_000

_KEYS_PER_TASK = 2_000_000
_KEYS_PER_SLICE = 20_000
_MAX_HASHES_PER_BAND = 32
_BITMAP_WORDS = [f"bits_{i}" for i in range(3)]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_Batches = Iterator[pa.RecordBatch]


class _TokenFrequencies(NamedTuple):
    """The most frequent tokens, sorted by value, and the number of sets containing each."""

    tokens: np.ndarray
    counts: np.ndarray

    def of(self, tokens: np.ndarray) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return np.where(self.tokens[indices] == tokens, self.counts[indices], 0)

    def encode(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary, sorted rarest first, and each token's index in it."""
        vocabulary, inverse_indices = np.unique(tokens, return_inverse=True)
        order = np.argsort(self.of(vocabulary), kind="stable")
        return vocabulary[order], np.argsort(order)[inverse_indices]


def find_similar_sets(
    sets: DataFrame, threshold: float, n_bands: int = NUM_BANDS
) -> DataFrame:
    """Find pairs of `sets` (id, tokens: distinct 64-bit hashes) with similarity >= `threshold`.

    Returns `id_a` < `id_b` and their exact Jaccard `similarity`. Raising `n_bands` generates more
    keys per set but fewer false positive candidates, at the same `MISS_RATE`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    sets = stage(sets.where("size(tokens) > 0"))
    limit = Fraction(str(threshold))
    pairs = (
        find_candidate_pairs(sets, limit, n_bands)
        .distinct()
        .join(sets.selectExpr("id AS id_a", "tokens AS a"), "id_a")
        .join(sets.selectExpr("id AS id_b", "tokens AS b"), "id_b")
    )
    overlap = F.array_size(F.array_intersect("a", "b"))
    total_size = F.array_size("a").cast("bigint") + F.array_size("b")
    return pairs.where(
        overlap >= _multiply_ceil(total_size, limit / (1 + limit))
    ).select("id_a", "id_b", (overlap / (total_size - overlap)).alias("similarity"))


def find_candidate_pairs(
    sets: DataFrame, limit: Fraction, n_bands: int = NUM_BANDS
) -> DataFrame:
    """Find `id_a`, `id_b` pairs that share a bucket and pass the bitmap filter. They may repeat."""
    frequencies = _collect_token_frequencies(sets)
    sub_bucket_keys = (
        _rarest_tokens(sets, limit, frequencies)
        .groupBy(F.col("member").alias("id"))
        .agg(
            F.collect_list(F.shiftright(F.hash("token"), 16).cast("smallint")).alias(
                "divisions"
            )
        )
    )
    id_type = sets.schema["id"].dataType.simpleString()
    bitmap_ddl = ", ".join(f"{word} bigint" for word in _BITMAP_WORDS)
    routed_df = (
        sets.select("id", "tokens")
        .join(sub_bucket_keys.hint("shuffle_hash"), "id")
        .mapInArrow(
            partial(
                _route_buckets,
                frequencies=frequencies,
                multipliers=_build_hash_multipliers(float(limit), n_bands),
            ),
            f"id {id_type}, size int, divisions array<smallint>, {bitmap_ddl}, route int, keys array<int>",
        )
    )
    n_partitions = max(
        get_shuffle_partitions(sets.sparkSession),
        sets.count() * n_bands // _KEYS_PER_TASK,
    )
    pairs = routed_df.repartition(n_partitions, "route").mapInArrow(
        partial(_pair_within_buckets, limit=limit), f"a {id_type}, b {id_type}"
    )
    return pairs.where("a != b").selectExpr(
        "least(a, b) AS id_a", "greatest(a, b) AS id_b"
    )


def _multiply_ceil(size: Column, factor: Fraction) -> Column:
    return ceil_div(size * factor.numerator, factor.denominator)


def _build_hash_multipliers(threshold: float, n_bands: int) -> np.ndarray:
    """Generate multipliers for as many hash functions per band as `MISS_RATE` allows."""
    band_sizes = range(1, _MAX_HASHES_PER_BAND + 1)
    band_size = max(
        (n for n in band_sizes if (1 - threshold**n) ** n_bands <= MISS_RATE), default=1
    )
    return (
        np.random.default_rng(0).integers(
            2**64, size=(n_bands, band_size), dtype=np.uint64
        )
        | 1
    )


def _collect_token_frequencies(sets: DataFrame) -> _TokenFrequencies:
    token_counts = (
        sets.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    top_tokens = (
        token_counts.orderBy(F.desc("count"), "token").limit(RANKED_TOKENS).toArrow()
    )
    return _TokenFrequencies(
        *(column.to_numpy() for column in top_tokens.sort_by("token").columns)
    )


def _rarest_tokens(
    sets: DataFrame, limit: Fraction, frequencies: _TokenFrequencies
) -> DataFrame:
    """Return (`member`, `token`) rows for each set's prefix: enough rare tokens to share one if similar."""

    @F.arrow_udf("array<bigint>")
    def sort_by_frequency(token_lists: pa.Array) -> pa.Array:
        tokens, offsets = _unpack_list_array(token_lists)
        vocabulary, codes = frequencies.encode(tokens)
        sorted_codes = np.sort(
            _offsets_to_row_indices(offsets) * len(vocabulary) + codes
        ) % len(vocabulary)
        return pa.ListArray.from_arrays(offsets, vocabulary[sorted_codes])

    size = F.array_size("tokens").cast("bigint")
    prefix = F.slice(
        sort_by_frequency("tokens"),
        1,
        (size - _multiply_ceil(size, limit) + 1).cast("int"),
    )
    return sets.select(
        F.col("id").alias("member"), F.explode_outer(prefix).alias("token")
    )


def _route_buckets(
    batches: _Batches, frequencies: _TokenFrequencies, multipliers: np.ndarray
) -> _Batches:
    """Emit one row per set and partition key (`route`), with the set's bucket `keys` for it.

    A bucket is routed by the rarest token that produced one of its MinHash values. All sets in the
    bucket share that token, as do many buckets of one set, so the shuffle has far fewer rows per
    set than there are bands.
    """
    for batch in filter(len, batches):
        tokens, offsets = _unpack_list_array(batch["tokens"])
        vocabulary, codes = frequencies.encode(tokens)
        n_routes = (frequencies.of(vocabulary) // SETS_PER_ROUTE + 1).astype(np.uint64)
        vocabulary = vocabulary.view(np.uint64)
        keys, rarest_codes = _compute_band_keys(vocabulary, codes, offsets, multipliers)
        routes = _hash_to_32_bits(
            vocabulary[rarest_codes] + _hash_to_32_bits(keys) % n_routes[rarest_codes]
        )
        buckets = np.sort(routes << 32 | _hash_to_32_bits(keys), axis=1)
        is_route_start = np.ones(buckets.shape, bool)
        is_route_start[:, 1:] = buckets[:, 1:] >> 32 != buckets[:, :-1] >> 32
        route_starts = np.flatnonzero(is_route_start)
        buckets = buckets.ravel()
        set_metadata = pa.record_batch(
            {
                "id": batch["id"],
                "size": np.diff(offsets).astype(np.int32),
                "divisions": batch["divisions"],
                **dict(zip(_BITMAP_WORDS, _build_bitmaps(tokens, offsets[:-1]))),
            }
        ).take(route_starts // len(multipliers))
        route = pa.array((buckets[route_starts] >> 32).astype(np.int32))
        keys = pa.ListArray.from_arrays(
            np.r_[route_starts, len(buckets)], buckets.astype(np.int32)
        )
        yield pa.record_batch(
            [*set_metadata.columns, route, keys],
            [*set_metadata.schema.names, "route", "keys"],
        )


def _compute_band_keys(
    vocabulary: np.ndarray,
    codes: np.ndarray,
    offsets: np.ndarray,
    multipliers: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per set and band, the sum of MinHash values and the lowest contributing token code."""
    sizes = np.diff(offsets)
    size_groups = [np.flatnonzero(sizes == size) for size in np.unique(sizes)]
    code_matrices = [
        codes[offsets[group] + np.arange(sizes[group[0]])[:, None]]
        for group in size_groups
    ]
    keys = np.empty((len(multipliers), len(sizes)), np.uint64)
    min_codes = np.empty(keys.shape, np.int64)
    # Pack the token code into each hash's low bits so the minimum also identifies its token.
    code_mask = np.uint64(2 ** len(vocabulary).bit_length() - 1)
    vocabulary_codes = np.arange(len(vocabulary), dtype=np.uint64)[:, None]
    for band_index, band_multipliers in enumerate(multipliers):
        hashes = vocabulary[:, None] * band_multipliers & ~code_mask | vocabulary_codes
        minhashes = np.concatenate(
            [hashes.take(matrix, axis=0).min(axis=0) for matrix in code_matrices]
        )
        minhash_codes = (minhashes & code_mask).T.astype(np.int64, order="C")
        keys[band_index] = (
            vocabulary.take(minhash_codes) * band_multipliers[:, None]
        ).sum(axis=0)
        min_codes[band_index] = minhash_codes.min(axis=0)
    original_order = np.argsort(np.concatenate(size_groups))
    return keys.T[original_order], min_codes.T[original_order]


def _build_bitmaps(
    tokens: np.ndarray, start_offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Build XOR bitmaps whose Hamming distance is a lower bound on the symmetric difference size."""
    bit_positions = _hash_to_32_bits(tokens.view(np.uint64)) % (64 * len(_BITMAP_WORDS))
    for word_index in range(len(_BITMAP_WORDS)):
        bits = (bit_positions >> 6 == word_index).astype(np.uint64) << (
            bit_positions & 63
        )
        yield np.bitwise_xor.reduceat(bits, start_offsets).view(np.int64)


def _pair_within_buckets(batches: _Batches, limit: Fraction) -> _Batches:
    """Emit the pairs of sets in each sub-bucket of a partition that pass the bitmap filter."""
    if not (batches := list(filter(len, batches))):
        return
    (batch,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    words = [batch[word].to_numpy().view(np.uint64) for word in _BITMAP_WORDS]
    folded_bitmaps = np.bitwise_xor.reduce(words)
    # Similar sets differ in no more tokens than their tolerances' sum; the epsilon covers rounding.
    tolerances = batch["size"].to_numpy() * float((1 - limit) / (1 + limit)) + 1e-3
    for members, n_following in _iter_sub_buckets(batch):
        bitmaps = folded_bitmaps[members]
        member_tolerances = tolerances[members]
        left = np.flatnonzero(n_following)
        step = 1
        buffer = []
        n_buffered = 0
        while len(left):
            right = left + step
            matched = left[
                _count_bits(bitmaps[left] ^ bitmaps[right])
                <= member_tolerances[left] + member_tolerances[right]
            ]
            buffer.append(members[matched] * len(batch) + members[matched + step])
            left = left[n_following[left] > step]
            step = step + 1
            n_buffered = n_buffered + len(matched)
            if n_buffered >= _KEYS_PER_TASK or not len(left):
                a, b = np.divmod(np.concatenate(buffer), len(batch))
                hamming_distances = sum(
                    _count_bits(word[a] ^ word[b]) for word in words
                )
                is_candidate = hamming_distances <= tolerances[a] + tolerances[b]
                pairs = np.unique(
                    (np.minimum(a, b) * len(batch) + np.maximum(a, b))[is_candidate]
                )
                a, b = np.divmod(pairs, len(batch))
                yield pa.record_batch(
                    {"a": batch["id"].take(a), "b": batch["id"].take(b)}
                )
                buffer, n_buffered = [], 0


def _iter_sub_buckets(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row indices grouped by sub-bucket, and how many follow each in its group."""
    keys, offsets = _unpack_list_array(batch["keys"])
    members = _offsets_to_row_indices(offsets)
    buckets = (batch["route"].to_numpy().astype(np.int64)[members] << 32) + keys
    members, sizes = _drop_singleton_buckets(buckets, members)
    sub_bucket_keys, offsets = _unpack_list_array(batch["divisions"])
    bucket_offsets = np.r_[0, np.cumsum(sizes)]
    chunk_starts = np.flatnonzero(
        np.diff(bucket_offsets[:-1] // _KEYS_PER_SLICE, prepend=-1)
    )
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(sizes)]):
        chunk = members[bucket_offsets[start] : bucket_offsets[end]]
        counts = offsets[chunk + 1] - offsets[chunk]
        key_indices = np.repeat(
            offsets[chunk + 1] - np.cumsum(counts), counts
        ) + np.arange(counts.sum())
        bucket_ids = np.repeat(np.arange(end - start, dtype=np.int64), sizes[start:end])
        chunk, sub_bucket_sizes = _drop_singleton_buckets(
            (bucket_ids << 16).repeat(counts) + sub_bucket_keys[key_indices],
            chunk.repeat(counts),
        )
        yield chunk, np.repeat(
            np.cumsum(sub_bucket_sizes), sub_bucket_sizes
        ) - np.arange(len(chunk)) - 1


def _drop_singleton_buckets(
    buckets: np.ndarray, members: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the members of non-singleton buckets, grouped by bucket, and those buckets' sizes."""
    order = np.argsort(buckets)
    sizes = np.diff(np.r_[0, np.flatnonzero(np.diff(buckets[order])) + 1, len(buckets)])
    return members[order[np.repeat(sizes > 1, sizes)]], sizes[sizes > 1]


def _unpack_list_array(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = list_array.offsets.to_numpy()
    return list_array.flatten().to_numpy(), offsets - offsets[0]


def _offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int64), np.diff(offsets))


def _hash_to_32_bits(values: np.ndarray) -> np.ndarray:
    return values * _HASH_MULTIPLIER >> 32


def _count_bits(words: np.ndarray) -> np.ndarray:
    words = words - (words >> 1 & 0x5555555555555555)
    words = (words & 0x3333333333333333) + (words >> 2 & 0x3333333333333333)
    return ((words + (words >> 4)) & 0x0F0F0F0F0F0F0F0F) * 0x0101010101010101 >> 56


def expand_member_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of groups into pairs of their members, with `member_a` < `member_b`.

    `group_pairs` has `id_a`, `id_b` (possibly equal) and any other columns, which pass through;
    `members` has `id`, `member` and the group size `n_members`. Groups are split into tiles, so
    the pairs of a large group are generated across many tasks.
    """
    n_tiles = ceil_div(F.col("n_members"), TILE_SIZE)
    tiled_df = members.select(
        "id", F.pmod(F.xxhash64("member"), n_tiles).alias("tile"), "member"
    )
    tiles = tiled_df.select("id", "tile").distinct()
    pairs = (
        group_pairs.join(tiles.toDF("id_a", "tile_a"), "id_a")
        .join(tiles.toDF("id_b", "tile_b"), "id_b")
        .join(tiled_df.toDF("id_a", "tile_a", "a"), ["id_a", "tile_a"])
        .join(tiled_df.toDF("id_b", "tile_b", "b").hint("merge"), ["id_b", "tile_b"])
        .where("id_a != id_b OR a < b")
    )
    extra_cols = group_pairs.drop("id_a", "id_b").columns
    return pairs.selectExpr(
        "least(a, b) AS member_a", "greatest(a, b) AS member_b", *extra_cols
    )
