"""Helpers for validating embeddings and converting them to NumPy matrices inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repurchase.llm.arrays import lengths_to_run_ids, concat_ranges
from repurchase.llm.sampling import bounded_sample


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return (vec_id, embedding) for rows with a non-null id and a non-zero vector of finite values."""
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    )


def sample_matrix(vectors: DataFrame, limit: int) -> np.ndarray:
    """Sample at most `limit` vectors into a matrix whose row order does not depend on partitioning."""
    sample = bounded_sample(
        vectors.select("vec_id", "embedding"), F.struct("vec_id", "embedding"), limit
    )
    table = sample.select("embedding", F.xxhash64("embedding").alias("place")).toArrow()
    return to_matrix(table.sort_by("place")["embedding"])


def to_matrix(
    embeddings: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert vectors to float64 matrix rows, zero-padded or truncated to `width` (default: the maximum length)."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    values = pc.list_flatten(embeddings).to_numpy().astype(np.float64)
    width = width or lengths.max(initial=1)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    rows = lengths_to_run_ids(lengths)
    columns = concat_ranges(0, lengths)
    padded = np.zeros((len(lengths), width))
    padded[rows[columns < width], columns[columns < width]] = values[columns < width]
    return padded


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow. Zero rows stay zero."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)
