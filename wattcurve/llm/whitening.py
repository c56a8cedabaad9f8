"""PCA whitening: project embeddings onto their top principal components, at unit variance.

A few directions often dominate raw embeddings, and therefore every distance. The components are
the singular vectors of the centred rows (:mod:`bidiagonal`), fitted on the full dataset. Rows are
centred before any multiplication, so a large common offset causes no loss of precision.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcurve.llm.batches import map_chunks
from wattcurve.llm.bidiagonal import leading_singular_vectors
from wattcurve.models import blocks
from wattcurve.sources.tables import create_small_dataframe

logger = logging.getLogger(__name__)

# Maximum number of vector elements per task (64 MB).
_TASK_ENTRIES = 1 << 23
# A standard deviation below this fraction of the vectors' RMS norm is treated as rounding error.
_NOISE_TOLERANCE = 1e-12
_MODEL_SCHEMA = """
    count long, sums array<double>, total_variance double, deviations array<double>,
    components array<array<double>>"""


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted on ``count`` vectors with element-wise totals ``sums``.

    Each row of ``components`` is a unit vector whose largest-magnitude element is positive.
    ``deviations`` holds the standard deviations along them, in descending order. All variances are
    population variances (divided by ``count``).
    """

    count: int
    sums: np.ndarray
    total_variance: float
    deviations: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / self.total_variance

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder as a single Parquet row that any tool can read."""
        row = tuple(np.asarray(field).tolist() for field in astuple(self))
        create_small_dataframe(spark, [row], _MODEL_SCHEMA).coalesce(1).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        """Load a saved model to project new vectors, such as search queries, into the same space."""
        [(count, sums, variance, deviations, axes)] = spark.read.parquet(path).head(2)
        components = np.reshape(axes, (len(deviations), len(sums)))
        return cls(count, np.array(sums), variance, np.array(deviations), components)

    def apply(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Filter to rows with a valid vector and add their ``whitened`` coordinates.

        An existing ``whitened`` column is replaced and all others are kept. No shuffle is needed.
        """
        mean = self.sums / max(self.count, 1)
        projection = self.components.T / self.deviations

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            coordinates = (_as_matrix(vectors) - mean) @ projection
            row_offsets = np.arange(len(vectors) + 1) * projection.shape[1]
            return pa.ListArray.from_arrays(row_offsets, coordinates.ravel())

        return df.filter(_is_usable(column, len(mean))).withColumn(
            "whitened", whiten(column)
        )


def fit(
    df: DataFrame, column: str = "embedding", components: int = 8, seed: int = 42
) -> Whitening:
    """Fit the top principal components of all valid vectors, to double precision.

    A vector is valid if it has the most common dimension (the larger on a tie) and only finite
    elements. Null vectors, empty vectors and those containing nulls are invalid. Duplicate rows all
    count. Zero-variance directions cannot be whitened, so rank-deficient input yields fewer
    components, and empty input yields none. Components of equal variance form an arbitrary
    orthonormal basis of their subspace. Other columns are ignored.
    """
    dim_counts_df = (
        df.filter(_is_finite(column)).groupBy(F.size(column).alias("width")).count()
    )
    most_common, finite_count = dim_counts_df.agg(
        F.max(F.struct("count", "width")), F.sum("count")
    ).first()
    if most_common is None:
        return Whitening(0, np.zeros(0), 0.0, np.zeros(0), np.zeros((0, 0)))
    count, dim = most_common
    if finite_count > count:
        logger.warning(
            "%d vectors are left out, as they lack %d entries.",
            finite_count - count,
            dim,
        )

    num_partitions = blocks.choose_task_count(
        df.sparkSession, count, max(_TASK_ENTRIES // dim, 1)
    )
    vectors_df = (
        df.filter(_is_usable(column, dim)).select(column).repartition(num_partitions)
    )
    matrices = _to_matrix_blocks(vectors_df, column)
    [sums] = blocks.summed(matrices, lambda matrix: [matrix.sum(axis=0)])
    mean = sums / count
    centred = matrices.map(lambda matrix: matrix - mean)
    [sum_squares] = blocks.summed(centred, lambda matrix: [(matrix**2).sum()])

    singular_values, axes = leading_singular_vectors(
        centred, dim, np.sqrt(sum_squares), components, seed
    )
    deviations = singular_values / np.sqrt(count)
    above_noise = deviations > _NOISE_TOLERANCE * np.sqrt(
        sum_squares / count + mean @ mean
    )
    signs = np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], axis=1)
    )
    return Whitening(
        count,
        sums,
        sum_squares / count,
        deviations[above_noise],
        (signs * axes)[above_noise],
    )


def identity_error(whitened_df: DataFrame) -> float:
    """Return the max absolute error of the ``whitened`` covariance vs. the identity; 0 if empty."""
    vectors_df = whitened_df.filter(F.size("whitened") > 0)
    if vectors_df.isEmpty():
        return 0.0
    matrices = _to_matrix_blocks(vectors_df, "whitened")
    count, sums = blocks.summed(
        matrices, lambda matrix: [len(matrix), matrix.sum(axis=0)]
    )
    centred = matrices.map(lambda matrix: matrix - sums / count)
    [scatter_matrix] = blocks.summed(centred, lambda matrix: [matrix.T @ matrix])
    return float(np.abs(scatter_matrix / count - np.eye(len(sums))).max())


def _is_finite(column: str) -> Column:
    """Check for a non-empty, finite vector. Spark orders NaN above infinity, so NaN fails too."""
    return (F.size(column) > 0) & F.forall(column, lambda x: F.abs(x) < float("inf"))


def _is_usable(column: str, dim: int) -> Column:
    return (F.size(column) == dim) & _is_finite(column)


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _to_matrix_blocks(df: DataFrame, column: str) -> RDD:
    """Stack equal-length vectors row-wise into matrices of a few megabytes each."""

    def serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [[len(batch)], [_as_matrix(batch[column]).tobytes()]]

    serialized_df = map_chunks(
        df.select(column), serialize_batches, "rows int, entries binary", bulky=column
    )
    return serialized_df.rdd.map(
        lambda row: np.frombuffer(row["entries"]).reshape(row["rows"], -1)
    )
