"""Multiply two small sparse binary matrices, each given as a list of column indices per row."""

import numpy as np
import pyarrow as pa

from subferry.llm.batches import (
    bounded_slices,
    sizes_to_parent_indices,
    concat_ranges,
    runs,
)

# Number of dense panel cells, or sparse entry pairs, processed at once.
_PANEL_SIZE = 1 << 20
# Dense multiplication computes about this many cells in the time it takes to process one sparse entry pair.
_DENSE_SPEEDUP = 256


class _CSCMatrix:
    """A binary matrix in compressed sparse column (CSC) format."""

    def __init__(self, matrix: pa.ListArray):
        columns = matrix.flatten().to_numpy()
        order = np.argsort(columns)
        self.height = len(matrix)
        self.rows = sizes_to_parent_indices(matrix.value_lengths().to_numpy())[order]
        self.starts, self.sizes = runs(columns[order])
        self.names = columns[order[self.starts]]

    def rows_in(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[concat_ranges(self.starts[columns], self.sizes[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        panel = np.zeros((self.height, len(columns)), np.float32)
        panel[self.rows_in(columns), sizes_to_parent_indices(self.sizes[columns])] = 1
        return panel


def overlap_counts(left_rows: pa.ListArray, right_rows: pa.ListArray) -> np.ndarray:
    """Count the columns that each left row shares with each right row, i.e. ``left @ right.T``.

    Counts are accumulated per panel, using matrix multiplication for dense columns and entry pairs for sparse ones.
    """
    left = _CSCMatrix(left_rows)
    right = _CSCMatrix(right_rows)
    _, left_idx, right_idx = np.intersect1d(
        left.names, right.names, assume_unique=True, return_indices=True
    )
    counts = np.zeros((left.height, right.height), np.int64)
    pair_counts = left.sizes[left_idx] * right.sizes[right_idx]
    is_dense = pair_counts * _DENSE_SPEEDUP >= counts.size
    dense_cols = np.flatnonzero(is_dense)
    sparse_cols = np.flatnonzero(~is_dense)

    for panel in bounded_slices(
        np.full(len(dense_cols), max(counts.shape)), _PANEL_SIZE
    ):
        counts += (
            left.dense(left_idx[dense_cols[panel]])
            @ right.dense(right_idx[dense_cols[panel]]).T
        ).astype(np.int64)
    for panel in bounded_slices(pair_counts[sparse_cols], _PANEL_SIZE):
        left_cols = left_idx[sparse_cols[panel]]
        right_cols = np.repeat(right_idx[sparse_cols[panel]], left.sizes[left_cols])
        flat_idx = np.repeat(
            left.rows_in(left_cols), right.sizes[right_cols]
        ) * right.height + right.rows_in(right_cols)
        counts += np.bincount(flat_idx, minlength=counts.size).reshape(counts.shape)
    return counts
