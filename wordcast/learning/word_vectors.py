"""Dense word embeddings from a truncated SVD of the positive PMI matrix of bigrams (Levy and Goldberg, 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.functions.text import CONTEXT
from wordcast.operators.joins import CachedJoinRows
from wordcast.operators.lexicon import with_marginals
from wordcast.sources.scratch import store

_EXTRA_DIRECTIONS = 16
# Relative convergence tolerance. The improvement more than halves each iteration, so once it is this small, the
# total remaining improvement is smaller still.
_SETTLED = 0.05
_NEGLIGIBLE = 1e-12


def learn_vectors(bigrams: DataFrame, size: int = 32) -> DataFrame:
    """Return (word, followers, vector) for each distinct w1 in the (w1, w2, cnt) bigrams.

    Uses randomised subspace iteration (Halko, Martinsson and Tropp, 2011). The sparse matrix and both vector tables
    stay distributed, with each matrix product computed as a join and an aggregation. Only small square Gram matrices
    are collected to the driver.
    """
    dim = size + _EXTRA_DIRECTIONS
    lift = (
        F.col("cnt").cast("double")
        * F.col("grand")
        / (F.col("left").cast("double") * F.col("right"))
    )
    ppmi = store(
        with_marginals(bigrams).select(
            *CONTEXT, F.greatest(F.log(lift), F.lit(0.0)).alias("value")
        )
    )
    random_signs = ", ".join(f"if(xxhash64(w2, {i}) < 0, -1D, 1D)" for i in range(dim))
    left = store(
        _weighted_sums(
            ppmi.df.withColumn("vector", F.expr(f"array({random_signs})")), "w1", dim
        )
    )

    captured_energy = 0.0
    with CachedJoinRows(ppmi, ["w1"]) as ppmi_by_w1, CachedJoinRows(
        ppmi, ["w2"]
    ) as ppmi_by_w2:
        # The loop terminates because the captured energy is bounded and cannot keep growing by a fixed fraction.
        while True:
            right = store(_weighted_sums(ppmi_by_w1.join(left), "w2", dim))
            rotation, eigenvalues = _best_directions(
                _gram_matrix(left.df, dim), _gram_matrix(right.df, dim)
            )
            previous_energy, captured_energy = captured_energy, eigenvalues[:size].sum()
            if captured_energy - previous_energy <= _SETTLED * captured_energy:
                break
            rotated = right.derived(_multiply_by_matrix(right.df, rotation))
            previous_left, left = left, store(
                _weighted_sums(ppmi_by_w2.join(rotated), "w1", dim)
            )
            previous_left.discard()
            right.discard()

    # Scaling by the square root of the singular values is standard for word similarity.
    vectors = _multiply_by_matrix(
        left.df, rotation[:, :size] * eigenvalues[:size] ** 0.25
    )
    follower_counts = ppmi.df.groupBy("w1").agg(F.count("*").alias("followers"))
    return follower_counts.join(vectors, "w1").withColumnRenamed("w1", "word")


def _weighted_sums(entries: DataFrame, key: str, dim: int) -> DataFrame:
    """Sum `value` * `vector` per key. Built-in sums allow whole-stage codegen and partial aggregation."""
    sum_exprs = ", ".join(f"sum(value * vector[{i}])" for i in range(dim))
    return entries.groupBy(key).agg(F.expr(f"array({sum_exprs})").alias("vector"))


def _as_matrix(batch: pa.RecordBatch, dim: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(-1, dim)


def _gram_matrix(vectors: DataFrame, dim: int) -> np.ndarray:
    """Compute the Gram matrix X.T @ X, where each row of X is a `vector`."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((dim, dim))
        for batch in batches:
            block = _as_matrix(batch, dim)
            partial_gram += block.T @ block
        yield pa.record_batch(
            {"cell": np.arange(dim * dim), "product": partial_gram.ravel()}
        )

    partials = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell long, product double"
    )
    flat_gram = np.zeros(dim * dim)
    for index, product in partials.groupBy("cell").sum("product").collect():
        flat_gram[index] = product
    return flat_gram.reshape(dim, dim)


def _multiply_by_matrix(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Right-multiply the vector in each (key, vector) row by a small local matrix."""
    key = vectors.columns[0]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            product = _as_matrix(batch, matrix.shape[0]) @ matrix
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * matrix.shape[1]
            yield pa.record_batch(
                {
                    key: batch[key],
                    "vector": pa.ListArray.from_arrays(offsets, product.ravel()),
                }
            )

    return vectors.mapInArrow(multiply, f"{key} string, vector array<double>")


def _best_directions(
    left_gram: np.ndarray, right_gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the transform that orthonormalises the left vectors, and the energy captured by each direction.

    Directions are sorted by descending energy (squared singular value). If the matrix is rank-deficient, the
    missing directions are set to zero.
    """
    left_eigenvalues, left_eigenvectors = np.linalg.eigh(left_gram)
    is_nonzero = left_eigenvalues > _NEGLIGIBLE * left_eigenvalues.max()
    whitening = left_eigenvectors * np.where(
        is_nonzero, 1 / np.sqrt(np.where(is_nonzero, left_eigenvalues, 1.0)), 0.0
    )
    eigenvalues, eigenvectors = np.linalg.eigh(whitening.T @ right_gram @ whitening)
    return whitening @ eigenvectors[:, ::-1], np.maximum(eigenvalues[::-1], 0.0)
