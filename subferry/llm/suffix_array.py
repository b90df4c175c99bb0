"""Suffix array construction by two-stage sorting, based on Itoh and Tanaka (SPIRE 1999) and Ko and Aluru (CPM 2003).

Suffixes are sorted by their first ``depth`` bytes only, which is enough to find repeats of that length.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from subferry.llm.batches import sizes_to_offsets, concat_ranges, runs

_COMPARE_BATCH_SIZE = 4096


def _prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.pad(text, (0, depth)), depth)


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Return whether each suffix is S-type (smaller than the next suffix), based on the first differing byte."""
    starts, sizes = runs(text)
    return np.repeat(np.diff(text[starts].astype(np.int16), append=-1) > 0, sizes)


def _sort_by_prefix(prefixes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    keys = pa.Array.from_buffers(
        pa.binary(prefixes.shape[1]),
        len(suffixes),
        [None, pa.py_buffer(prefixes[suffixes])],
    )
    return suffixes[pc.array_sort_indices(keys).to_numpy()]


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of a byte array, sorted ascending by their first ``depth`` bytes (zero-padded).

    Only S-type suffixes are sorted directly, into the end of their first byte's bucket. Each L-type suffix is larger
    than its successor, so its position is induced when an ascending scan of the buckets reaches that successor.
    """
    suffix_array = np.empty(len(text), np.int64)
    is_s_type = _is_s_type(text)
    prefixes = _prefixes(text, depth)
    bucket_offsets = sizes_to_offsets(np.bincount(text, minlength=256))

    s_suffixes = np.flatnonzero(is_s_type)
    s_suffixes = s_suffixes[np.argsort(text[s_suffixes], kind="stable")]
    s_bucket_starts = bucket_offsets[1:] - np.bincount(text[s_suffixes], minlength=256)
    for start, size in zip(*runs(text[s_suffixes])):
        offset = s_bucket_starts[text[s_suffixes[start]]]
        suffix_array[offset : offset + size] = _sort_by_prefix(
            prefixes, s_suffixes[start : start + size]
        )

    bucket_heads = bucket_offsets[:-1].copy()

    def induce_from(sorted_suffixes: np.ndarray) -> None:
        predecessors = sorted_suffixes[sorted_suffixes > 0] - 1
        predecessors = predecessors[~is_s_type[predecessors]]
        counts = np.bincount(text[predecessors], minlength=256)
        suffix_array[concat_ranges(bucket_heads, counts)] = predecessors[
            np.argsort(text[predecessors], kind="stable")
        ]
        bucket_heads[:] += counts

    induce_from(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        # A run of identical bytes appends to the bucket currently being scanned.
        while scan_start < (scan_stop := bucket_heads[byte]):
            induce_from(suffix_array[scan_start:scan_stop])
            scan_start = scan_stop
        induce_from(suffix_array[s_bucket_starts[byte] : bucket_offsets[byte + 1]])
    return suffix_array


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent pair in ``suffixes``, capped at ``depth``."""
    prefixes = _prefixes(text, depth)
    lcp = np.empty(max(len(suffixes) - 1, 0), np.int64)
    for start in range(0, len(lcp), _COMPARE_BATCH_SIZE):
        rows = prefixes[suffixes[start : start + _COMPARE_BATCH_SIZE + 1]]
        differs = rows[1:] != rows[:-1]
        first_diff = differs.argmax(axis=1)
        lcp[start : start + _COMPARE_BATCH_SIZE] = np.where(
            differs[np.arange(len(first_diff)), first_diff], first_diff, depth
        )
    return lcp
