"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, an odd multiplier that gives a good hash distribution.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the row that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def key_change_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and where any key differs from its previous value."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal keys."""
    return np.append(np.flatnonzero(key_change_mask(*keys)), len(keys[0]))


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of true values, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices whose total size, excluding each slice's last row, is less than `limit`."""
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of an Arrow binary array's bytes, along with its row offsets."""
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, values.offset + len(values) + 1
    )[values.offset :]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer so that every output bit depends on all input bits."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    return values ^ (values >> 29)


def bit_masks(bits: range, max_flips: int) -> np.ndarray:
    """Return all masks that flip at most `max_flips` of the given bits; none if it is negative."""
    single_bit_masks = [1 << bit for bit in bits]
    masks = [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(single_bit_masks, count)
    ]
    return np.array(masks, np.uint64)


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of bits into 64-bit values. The inverse of `unpack_bits`."""
    return np.packbits(bits, bitorder="little").view(np.uint64)


class KeyIndex:
    """Lookup index for 64-bit keys. A bitmap filters out most misses before the binary search."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._bits = min(len(keys).bit_length() + 5, 24)
        self._present = np.zeros(1 << self._bits, bool)
        self._present[self._slots(keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_RATIO_64) >> (64 - self._bits)).view(np.int64)

    def matches(
        self, probes: np.ndarray, limit: int = 1 << 19
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (probe indices, key indices) for all matches, in batches of about `limit`."""
        candidates = np.flatnonzero(self._present[self._slots(probes)])
        starts = np.searchsorted(self._keys, probes[candidates], "left")
        counts = np.searchsorted(self._keys, probes[candidates], "right") - starts
        for batch in slices_by_size(counts, limit):
            positions = concat_ranges(starts[batch], counts[batch])
            yield np.repeat(candidates[batch], counts[batch]), self._order[positions]
