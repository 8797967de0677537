"""Test row sums over matrix strips against direct NumPy indexing."""

import numpy as np
import pytest

from lockweave.llm.strips import (
    RowSums,
    matrix_to_strips,
    strips_to_matrix,
    build_transposed_sums,
)


@pytest.mark.parametrize(
    "rows, width", [(0, 3), (1, 8), (700, 0), (700, 19), (20_000, 9)]
)
def test_forward_and_transposed_sums_match_numpy(rows, width):
    rng = np.random.default_rng(0)
    indices = np.minimum(rng.zipf(1.5, (rows, 12)), 299).astype(np.uint16)
    matrix = rng.integers(-9, 9, (300, width))
    sums = strips_to_matrix(RowSums(indices).of(matrix_to_strips(matrix)), width)
    assert np.array_equal(sums, matrix[indices].sum(axis=1))

    vectors = rng.integers(-9, 9, (rows, width))
    expected = np.zeros_like(matrix)
    np.add.at(expected, indices, vectors[:, None])
    transposed_sums, sum_indices = build_transposed_sums(indices, len(matrix))
    strips = matrix_to_strips(np.pad(vectors, ((0, 1), (0, 0))))
    assert np.array_equal(
        strips_to_matrix(transposed_sums.of(strips), width)[sum_indices], expected
    )
