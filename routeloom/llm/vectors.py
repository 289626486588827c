"""Embedding helpers shared by the vector operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(embedding: str = "embedding") -> Column:
    """Check that all components of a vector are finite and at least one is nonzero."""
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(is_finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to the rows of a float64 matrix."""
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, avoiding overflow and underflow at extreme magnitudes."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def inner_products(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return each row's dot product with ``other``. Unlike ``@``, equal rows give equal results."""
    return np.einsum("ij,j->i", vectors, other)
