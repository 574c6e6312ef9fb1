"""Helpers for converting Arrow vectors to NumPy matrices and inner products to distances."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as zero-padded rows. Components beyond ``width`` are dropped, as they would only multiply zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros(
        (len(lengths), max(lengths.max(initial=0), width or 0)),
        np.result_type(values, np.int64),
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def to_deduplicated_matrix(
    table: pa.Table, width: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and one vector per id, chosen independently of the input row order."""
    ids = table["id"].to_numpy()
    matrix = to_matrix(table["vector"], width)
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*matrix.T[::-1], ids))
        ids, matrix = ids[order], matrix[order]
    ids, first_idx = np.unique(ids, return_index=True)
    return ids, matrix[first_idx]


def pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast the matrices to float and zero-pad them to the maximum width."""
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix.astype(float), ((0, 0), (0, width - matrix.shape[1])))
        for matrix in matrices
    ]


def norms_or_one(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, using 1 for zero vectors to avoid division by zero."""
    norms = np.linalg.norm(matrix, axis=1)
    return np.where(norms > 0, norms, 1.0)


def lift_to_unit_sphere(matrix: np.ndarray) -> tuple[np.ndarray, float]:
    """Map the rows onto a unit sphere with one extra dimension, and return them with the scale they were divided by.

    This reduces maximum inner product search to nearest neighbour search for a unit query (Bachrach et al., RecSys 2014).
    """
    scale = float(np.linalg.norm(matrix, axis=1).max()) or 1.0
    scaled = matrix / scale
    return (
        np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]),
        scale,
    )


def cosine_to_distance(cosine: np.ndarray) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))
