"""Helpers for converting vector columns to matrices and fitting spherical k-means on a sample."""

from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.llm.sampling import bounded_sample

# Maximum number of cells (clusters) in an index, and training vectors sampled per cell.
# Cells that end up with too many rows for one task are split into blocks.
MAX_CELLS = 2048
SAMPLES_PER_CELL = 32

_BATCH_ROWS = 2048


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite."""
    all_finite = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < inf
    )
    return F.coalesce(all_finite, F.lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Stack vectors as rows, zero-padded to the longest vector and to at least ``min_width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def pad_matrix(matrix: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad ``matrix`` to ``width`` columns."""
    return np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit L2 norm in double precision, avoiding overflow and underflow."""
    scaled = matrix.astype(float) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def sample_vectors(df: DataFrame, num_cells: int) -> np.ndarray:
    """Sample enough values from the ``vector`` column to fit ``num_cells`` cells."""
    sample = bounded_sample(
        df.select("vector"), ["vector"], num_cells * SAMPLES_PER_CELL
    )
    return as_matrix(sample.toArrow()["vector"])


def spherical_kmeans(
    points: np.ndarray, num_cells: int, iterations: int = 10
) -> np.ndarray:
    """Fit up to ``num_cells`` unit centroids to unit ``points``, seeded with the first points."""
    centroids = points[:num_cells].copy()
    if not len(points):
        return centroids
    batches = np.array_split(points, len(points) // _BATCH_ROWS + 1)
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        for batch in batches:
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_rows(sums[is_nonzero])
    return centroids
