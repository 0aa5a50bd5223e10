"""Build a shard's suffix array and longest common prefix (LCP) array, and merge sorted runs."""

from collections import deque

import numpy as np

from orgatlas.llm.arrays import key_change_mask

# Each refinement pass packs two ranks and a position into one 63-bit sort key.
MAX_BYTES = (1 << 21) - 1

# Number of consecutive suffixes processed by each vector lane in `build_lcp_array`.
_LANE_LENGTH = 64


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes, in lexicographic order.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes with equal prefixes so far form a
    group, whose number is their rank. Each pass sorts a group by the rank `depth` bytes ahead.
    Singleton groups are already sorted and are skipped in later passes.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes, not {size}")
    bits = size.bit_length()
    keys, depth = _pack_prefixes(data, 63 - bits)
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        packed = np.sort(keys << bits | suffixes)
        suffix_array[slots] = suffixes = packed & ((1 << bits) - 1)
        is_group_start = key_change_mask(packed >> bits)
        rank[suffixes] = groups = np.maximum.accumulate(slots * is_group_start) + 1
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = groups[unsorted] << bits | rank[np.minimum(suffixes + depth, size)]
        depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `suffix_array`, capped at `limit`.

    Follows Kasai et al. (2001): suffixes are visited in text order, where the LCP decreases by at
    most one per step. To vectorize the scan, the text is split into lanes processed in lockstep.
    """
    size = len(data)
    previous = np.full(size, size)
    previous[suffix_array[1:]] = suffix_array[:-1]
    padded = np.append(data, np.zeros(limit + 16, np.uint8))
    uint64_at = np.ndarray(size + limit + 8, "<u8", padded, strides=1).copy()
    lcp = np.empty(size, np.int64)
    lane_lcp = np.zeros(size // _LANE_LENGTH + 1, np.int64)
    for step in range(min(_LANE_LENGTH, size)):
        suffixes = np.arange(step, size, _LANE_LENGTH)
        predecessors = previous[step::_LANE_LENGTH]
        max_length = np.minimum(size - np.maximum(suffixes, predecessors), limit)
        length = np.maximum(lane_lcp[: len(suffixes)] - 1, 0)
        active = np.arange(len(suffixes))
        while len(active):
            matched = length[active]
            differences = (
                uint64_at[suffixes[active] + matched]
                ^ uint64_at[predecessors[active] + matched]
            )
            n_equal = np.bitwise_count((differences - 1) & ~differences) >> 3
            length[active] = matched = matched + n_equal
            active = active[(n_equal == 8) & (matched < max_length[active])]
        lcp[step::_LANE_LENGTH] = lane_lcp = np.minimum(length, max_length)
    return lcp[suffix_array]


def merge_sorted_runs(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort `strings`, a concatenation of sorted runs.

    Runs are merged pairwise, using binary search to find the insertion points.
    """
    run_starts = np.flatnonzero(strings[1:] < strings[:-1]) + 1
    runs = deque(np.split(np.arange(len(strings)), run_starts))
    while len(runs) > 1:
        left, right = runs.popleft(), runs.popleft()
        runs.append(
            np.insert(left, np.searchsorted(strings[left], strings[right]), right)
        )
    return runs[0]


def _pack_prefixes(data: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Pack as many leading bytes of each suffix as fit in `bits`; return (keys, prefix length)."""
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbol_bits = max(int(codes[-1]).bit_length(), 1)
    depth = bits // symbol_bits
    symbols = np.append(codes.take(data), np.zeros(depth, np.int64))
    keys = np.zeros(len(data), np.int64)
    for shift in range(depth):
        keys <<= symbol_bits
        keys |= symbols[shift : shift + len(data)]
    return keys, depth
