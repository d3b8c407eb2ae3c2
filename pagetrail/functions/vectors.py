"""Dense vectors stored as array columns. Vector arithmetic runs in numpy, one batch of rows at a time."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr, get, lit

# Sums of multiples of this step are exact in double precision, regardless of summation order.
GRID_STEP = 2.0**-20


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), dimensions)
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack segments of a numeric array into a binary column, which Spark copies in bulk rather than per element."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Pack the rows of a matrix as float32 using :func:`pack_arrays`."""
    return pack_arrays(
        matrix.astype(np.float32, copy=False).ravel(),
        np.arange(len(matrix) + 1) * matrix.shape[1],
    )


def unpack_array(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a column produced by :func:`pack_arrays` into one flat array."""
    if len(column) == 0:
        return np.empty(0, dtype)
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).cast(pa.binary())
    _, offsets, values = combined.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [combined.offset, combined.offset + len(combined)]
    ]
    return np.frombuffer(values[start:end], dtype)


def unpack_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Unpack a column produced by :func:`pack_matrix` into a matrix."""
    return unpack_array(column, np.float32).reshape(len(column), dimensions)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in float64. Zero rows stay zero, so their similarity to any vector is 0."""
    matrix = matrix.astype(np.float64)
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def round_to_grid(matrix: np.ndarray) -> np.ndarray:
    """Round values to multiples of ``GRID_STEP`` and cast to float32."""
    return (np.rint(matrix / GRID_STEP) * GRID_STEP).astype(np.float32)


def iter_slices(length: int, step: int) -> Iterator[slice]:
    """Split a range into slices of at most ``step`` elements to bound memory use per batch."""
    return (slice(start, min(start + step, length)) for start in range(0, length, step))


def unit_vector(vector: Column | str, dimensions: int) -> Column:
    """L2-normalize a vector and cast it to float32."""

    @arrow_udf("array<float>")
    def normalise(vectors: pa.Array) -> pa.Array:
        return to_lists(
            normalize_rows(to_matrix(vectors, dimensions)).astype(np.float32)
        )

    return normalise(vector)


def cosine_similarities(vector: Column | str, prototypes: np.ndarray) -> Column:
    """Compute the cosine similarity of a vector to each row of a small matrix; 0 if either is all zeros."""
    unit_prototypes = normalize_rows(prototypes)

    @arrow_udf("array<double>")
    def compute_similarities(vectors: pa.Array) -> pa.Array:
        # Unlike a BLAS product, einsum computes every row the same way, so equal vectors get identical scores.
        products = np.einsum(
            "ij,kj->ik",
            normalize_rows(to_matrix(vectors, unit_prototypes.shape[1])),
            unit_prototypes,
        )
        return to_lists(products.clip(-1, 1))

    return compute_similarities(vector)


def scalar_projections(vector: Column | str, prototypes: np.ndarray) -> Column:
    """Compute the scalar projection of a vector onto each row of a small matrix; 0 for an all-zero row."""
    unit_prototypes = normalize_rows(prototypes)

    @arrow_udf("array<float>")
    def compute_projections(vectors: pa.Array) -> pa.Array:
        return to_lists(
            round_to_grid(
                to_matrix(vectors, unit_prototypes.shape[1]) @ unit_prototypes.T
            )
        )

    return compute_projections(vector)


def argmax_choice(scores: str, choices: list) -> Column:
    """Return the choice at the index of the highest score. Ties go to the first choice."""
    return get(
        lit(choices), expr(f"int(array_position({scores}, array_max({scores}))) - 1")
    )
