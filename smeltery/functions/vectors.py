"""Cosine similarity, as a column expression for single pairs and as matrix operations for batches.

Both have the same semantics. The dot product is computed over the shorter vector's length and divided by
the norms of both full vectors. The similarity is 0 if either norm is 0. Null elements are treated as 0,
and a vector containing NaN or infinity is treated as null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of scores a task holds in memory at once.
MAX_MATRIX_ELEMENTS = 1 << 22

ArrowRows = pa.Table | pa.RecordBatch


def _dot(a: Column, b: Column) -> Column:
    products = F.zip_with(
        a, b, lambda x, y: F.coalesce(x.cast("double") * y, F.lit(0.0))
    )
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def cosine_similarity(a: Column, b: Column) -> Column:
    """Compute the cosine similarity of two array columns in double precision."""
    norm_product = F.sqrt(_dot(a, a)) * F.sqrt(_dot(b, b))
    return F.when(
        norm_product < float("inf"),
        F.coalesce(F.try_divide(_dot(a, b), norm_product), F.lit(0.0)),
    )


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Return whether a vector is nonzero and has exactly ``dimensions`` elements, all finite and non-null."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = ~F.exists(vector, F.isnull)
    return (
        (F.size(vector) == dimensions)
        & (max_abs > 0)
        & (max_abs < float("inf"))
        & has_no_nulls
    )


def max_vector_length(vectors: pa.Array | pa.ChunkedArray) -> int:
    """Return the number of elements in the longest vector."""
    return pc.max(pc.list_value_length(vectors)).as_py() or 0


def normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize ``vectors``, then truncate or pad to ``dimensions``, so dot products are cosine similarities.

    Returns the matrix and a mask of the valid (non-null and finite) rows.
    """
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    values = pc.list_flatten(vectors).fill_null(0).to_numpy().astype(np.float64)
    row_indices = np.repeat(np.arange(len(vectors)), lengths)
    column_indices = np.arange(len(values)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    norms = np.sqrt(np.bincount(row_indices, values * values, minlength=len(vectors)))
    is_valid = np.isfinite(norms) & vectors.is_valid().to_numpy(zero_copy_only=False)

    mask = (is_valid & (norms > 0))[row_indices] & (column_indices < dimensions)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[row_indices[mask], column_indices[mask]] = (
        values[mask] / norms[row_indices[mask]]
    )
    return matrix, is_valid


def normalize_embeddings(batch: ArrowRows) -> np.ndarray:
    """Return the ``embedding`` column of ``batch`` as a matrix of unit vectors."""
    return normalize_vectors(batch["embedding"], max_vector_length(batch["embedding"]))[
        0
    ]


def split_into_chunks(batch: ArrowRows, elements_per_row: int) -> list[ArrowRows]:
    """Split ``batch`` into chunks whose matrices stay within ``MAX_MATRIX_ELEMENTS``."""
    chunk_size = max(1, MAX_MATRIX_ELEMENTS // max(1, elements_per_row))
    return [
        batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
    ]
