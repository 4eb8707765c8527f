import tracemalloc

import numpy as np
import pytest

from encore.model.binning import as_binary, from_binary


@pytest.mark.parametrize("dtype", [np.uint8, np.uint16])
@pytest.mark.parametrize("width", [0, 3])
def test_sliced_binary_rows_round_trip_to_matrix(dtype, width):
    matrix = np.asfortranarray(np.arange(5 * width, dtype=dtype).reshape(5, width))
    assert as_binary(matrix).to_pylist() == [row.tobytes() for row in matrix]
    np.testing.assert_array_equal(
        from_binary(as_binary(matrix)[1:4], dtype), matrix[1:4], strict=True
    )


def test_binary_conversion_avoids_per_row_python_objects():
    matrix = np.ones((100_000, 4), np.uint8)
    from_binary(as_binary(matrix[:1]), np.uint8)
    tracemalloc.start()
    try:
        from_binary(as_binary(matrix), np.uint8)
        assert tracemalloc.get_traced_memory()[1] < 30 * len(matrix)
    finally:
        tracemalloc.stop()
