"""Cache-blocked sums of selected matrix rows, computed one column strip at a time.

A matrix with one row per term is far larger than the CPU cache, so gathering full rows is
memory-bound. An eight-column strip fits in cache and stays there while all its sums are computed.
"""

import numpy as np

STRIP_WIDTH = 8

_ROW_BATCH_SIZE = 65_536


def matrix_to_strips(matrix: np.ndarray) -> np.ndarray:
    """Split a matrix into an array of column strips, zero-padding the last one."""
    n_strips = -(-matrix.shape[1] // STRIP_WIDTH)
    padded = np.pad(matrix, ((0, 0), (0, n_strips * STRIP_WIDTH - matrix.shape[1])))
    return np.ascontiguousarray(
        padded.reshape(len(matrix), n_strips, STRIP_WIDTH).swapaxes(0, 1), np.float32
    )


def strips_to_matrix(strips: np.ndarray, width: int) -> np.ndarray:
    """Reassemble strips into a matrix and return its first ``width`` columns."""
    packed_rows = strips.view(f"V{STRIP_WIDTH * strips.itemsize}")[..., 0]
    return np.ascontiguousarray(packed_rows.T).view(strips.dtype)[:, :width]


class RowSums:
    """A gather-and-sum operator. Each index matrix row lists the strip rows in one sum."""

    def __init__(self, *index_matrices: np.ndarray):
        self._blocks, self._count = [], 0
        for matrix in index_matrices:
            ones = np.ones(matrix.shape[1], np.float32)
            step = _ROW_BATCH_SIZE // matrix.shape[1] + 1
            for start in range(0, len(matrix), step):
                row_idx = np.ascontiguousarray(matrix[start : start + step].T, np.intp)
                offset = self._count
                self._count = self._count + row_idx.shape[1]
                self._blocks.append(
                    (
                        ones,
                        row_idx,
                        slice(offset * STRIP_WIDTH, self._count * STRIP_WIDTH),
                    )
                )

    def of(self, strips: np.ndarray) -> np.ndarray:
        """Compute the row sums, returning one output strip per input strip."""
        sums = np.empty((*strips.shape[:-2], self._count, STRIP_WIDTH), np.float32)
        for strip_idx in np.ndindex(strips.shape[:-2]):
            strip = strips[strip_idx]
            strip_sums = sums[strip_idx].ravel()
            for ones, row_idx, out_slice in self._blocks:
                gathered = strip.take(row_idx, axis=0, mode="clip")
                np.dot(ones, gathered.reshape(len(ones), -1), out=strip_sums[out_slice])
        return sums


def build_transposed_sums(indices: np.ndarray, size: int) -> tuple[RowSums, np.ndarray]:
    """Build a sum for each index below ``size`` over the rows of ``indices`` that reference it.

    The second return value maps each index to its output row. Indices with similar reference
    counts are padded and batched together, so each strip needs an extra trailing row of zeros.
    """
    counts = np.bincount(indices.ravel(), minlength=size)
    alignments = 1 << np.maximum(np.frexp(counts)[1] - 2, 0)
    padded_lengths = np.maximum(-(-counts // alignments) * alignments, 1)
    order = np.argsort(padded_lengths, kind="stable")
    starts = np.empty(size, np.intp)
    starts[order] = np.cumsum(padded_lengths[order]) - padded_lengths[order]
    positions = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        indices.size
    )
    inverted_index = np.full(padded_lengths.sum(), len(indices))
    inverted_index[positions] = (
        np.argsort(indices.ravel(), kind="stable") // indices.shape[1]
    )
    widths, group_starts = np.unique(padded_lengths[order], return_index=True)
    groups = np.split(inverted_index, starts[order[group_starts[1:]]])
    sums = RowSums(*(group.reshape(-1, width) for group, width in zip(groups, widths)))
    return sums, np.argsort(order)
