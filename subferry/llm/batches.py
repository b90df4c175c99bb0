"""NumPy views over a task's Arrow batches: bytes, words, hashes and ragged ranges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per input byte, so batches are processed in slices of this size.
SLICE_BYTES = 1 << 20

# Constants from the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
NOT_WHITE_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of at most ``limit`` bytes without splitting any text. An oversized text gets its own slice."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), limit)


def list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = (values ^ values >> 32) * HASH_MULTIPLIER
    mixed ^= mixed >> 29
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> 32
    return mixed


class TextBuffer:
    """Non-null string or binary values stored in a contiguous ``bytes`` buffer and indexed by ``offsets``.

    ``octets[i]`` is the little-endian uint64 that starts at byte offset ``i``.
    """

    def __init__(self, values: pa.Array):
        values = values.cast(pa.large_binary())
        _, offset_buffer, data_buffer = values.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        padded = np.pad(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            (0, 8),
        )
        self.offsets = offsets - offsets[0]
        self.bytes = padded[:-8]
        self.octets = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

    def words(
        self, is_word_byte: np.ndarray = NOT_WHITE_SPACE
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word offsets, word lengths and word counts per text. A word is a run of ``is_word_byte`` bytes."""
        word_mask = np.concatenate([[False], is_word_byte[self.bytes], [False]])
        is_boundary = word_mask[1:] != word_mask[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & word_mask[1:])
        stops = np.flatnonzero(is_boundary & word_mask[:-1])
        return starts, stops - starts, np.diff(np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range."""
        hashes = (
            mix64(self.octets[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.astype(np.uint64) * HASH_MULTIPLIER
        )
        long_indices = np.flatnonzero(sizes > 8)
        num_tail_blocks = (sizes[long_indices] - 1) // 8
        block_offsets = 8 * concat_ranges(1, num_tail_blocks)
        tail_blocks = self.octets[
            np.repeat(starts[long_indices], num_tail_blocks) + block_offsets
        ]
        tail_blocks &= LOW_BYTE_MASKS[
            np.minimum(
                np.repeat(sizes[long_indices], num_tail_blocks) - block_offsets, 8
            )
        ]
        hashes[long_indices] += np.add.reduceat(
            mix64(tail_blocks + block_offsets.astype(np.uint64) * HASH_MULTIPLIER),
            sizes_to_offsets(num_tail_blocks)[:-1],
        )
        return hashes
