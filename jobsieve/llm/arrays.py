"""NumPy helpers for ragged arrays, stored as a flat array of values plus the ``offsets`` that delimit each row."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to cumulative offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def enumerate_rows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's row index and position within its row, given the row sizes."""
    offsets = sizes_to_offsets(sizes)
    return offsets_to_row_indices(offsets), np.arange(offsets[-1]) - np.repeat(
        offsets[:-1], sizes
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def count_distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Reduce each row with ``ufunc``, returning zero for empty rows."""
    non_empty = offsets[:-1] < offsets[1:]
    result = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return result


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array. Null lists are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(sizes)


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into one binary value, which is much cheaper for Spark to transfer than an array."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    return to_binary(
        matrix.ravel().view(np.uint8), np.arange(len(matrix) + 1) * row_bytes
    )


def unpack_rows(values: pa.Array, dtype: type, width: int) -> np.ndarray:
    """Unpack binary values into a matrix. Inverse of ``pack_rows``."""
    return from_binary(values)[0].view(dtype).reshape(-1, width)


def sum_by_index(index: np.ndarray, vectors: np.ndarray, num_rows: int) -> np.ndarray:
    """Scatter-add ``vectors`` into a matrix whose row r is the sum of the vectors with index r."""
    width = vectors.shape[-1]
    sums = np.zeros(num_rows * width, vectors.dtype)
    np.add.at(
        sums,
        (index.astype(np.intp)[..., None] * width + np.arange(width)).ravel(),
        vectors.ravel(),
    )
    return sums.reshape(num_rows, width)
