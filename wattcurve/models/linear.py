"""Ridge, lasso and elastic-net regression on standardised features.

The row count, means and scatter matrix are sufficient statistics for a penalised linear fit.
Each task reduces its partition to those moments, which merge exactly, so both pooled and per-zone
fits take a single pass and shuffle no input rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.models.matrices import as_matrix, as_vector
from wattcurve.names import PREDICTION, TARGET, ZONE
from wattcurve.operators.features import MODEL_INPUTS
from wattcurve.operators.lookup import lookup_join
from wattcurve.operators.metrics import split_error_aggregates
from wattcurve.sources.tables import create_small_dataframe

RIDGE_PENALTY = 10.0
# L1 ratio per model: the fraction of the unit penalty that is L1. The remainder is L2.
L1_SHARES = {"lasso": 1.0, "elastic_net": 0.5}
TERMS = [*MODEL_INPUTS, "intercept"]

# Features with a standard deviation below this are treated as constant and get a zero coefficient.
_MIN_DEVIATION = 1e-9
_CONVERGENCE_TOLERANCE = 1e-9
_MAX_SWEEPS = 100_000
# A pooled fit merges the per-partition moments into this many groups before collecting them.
_POOLING_GROUPS = 64
_MOMENTS_SCHEMA = "group bigint, rows bigint, mean array<double>, scatter array<double>"


class Moments(NamedTuple):
    """Count, means and centred cross-products of the features, with the target as last column."""

    rows: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        # Subtract the first row so that a constant column has a scatter of exactly zero.
        shifted = matrix - matrix[0]
        mean = shifted.mean(axis=0)
        centred = shifted - mean
        return cls(len(matrix), matrix[0] + mean, centred.T @ centred)

    @classmethod
    def from_records(cls, records: Iterable[dict]) -> Moments:
        def parse_record(record: dict) -> Moments:
            mean = np.array(record["mean"])
            return cls(
                record["rows"], mean, np.reshape(record["scatter"], (len(mean), -1))
            )

        return reduce(cls.merged, map(parse_record, records))

    def as_record(self, group: int) -> dict:
        return {"group": group, **self._asdict(), "scatter": self.scatter.ravel()}

    def merged(self, other: Moments) -> Moments:
        row_count = self.rows + other.rows
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.rows * other.rows / row_count)
        mean = self.mean + delta * (other.rows / row_count)
        return type(self)(
            row_count, mean, self.scatter + other.scatter + between_scatter
        )

    @property
    def scale(self) -> np.ndarray:
        """The inverse standard deviation of each feature, or 0 for a constant feature."""
        stddev = np.sqrt(np.diag(self.scatter)[:-1] / self.rows)
        return (stddev >= _MIN_DEVIATION) / np.maximum(stddev, _MIN_DEVIATION)

    def standardised(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the covariances of the standardised features with each other and the target."""
        covariance = self.scatter / self.rows
        scale = self.scale
        return (
            covariance[:-1, :-1] * np.outer(scale, scale),
            covariance[:-1, -1] * scale,
        )


class LinearFit(NamedTuple):
    """Coefficients of the standardised features, with the moments of the training data."""

    coefficients: np.ndarray
    moments: Moments

    @property
    def terms(self) -> list[float]:
        """The values of ``TERMS``. Features are centred, so the intercept is the target mean."""
        return [*self.coefficients.tolist(), float(self.moments.mean[-1])]

    @property
    def slopes(self) -> np.ndarray:
        """The coefficients on the original feature scale."""
        return self.coefficients * self.moments.scale

    def prediction(self) -> Column:
        return _prediction(
            F.lit(self.moments.mean.tolist()), F.lit(self.slopes.tolist())
        )

    def objective(self, l1_share: float) -> float:
        """Return half the training mean squared error plus the elastic-net penalty."""
        gram, target_cov = self.moments.standardised()
        weights = self.coefficients
        target_variance = self.moments.scatter[-1, -1] / self.moments.rows
        mse = target_variance - 2 * weights @ target_cov + weights @ gram @ weights
        penalty = l1_share * np.abs(weights).sum() + (1 - l1_share) / 2 * (
            weights @ weights
        )
        return float(mse / 2 + penalty)


def _prediction(mean: Column, slopes: Column) -> Column:
    contributions = (
        slopes[i] * (F.col(name) - mean[i]) for i, name in enumerate(MODEL_INPUTS)
    )
    return sum(contributions, start=mean[len(MODEL_INPUTS)])


def fit_ridge(moments: Moments, penalty: float = RIDGE_PENALTY) -> LinearFit:
    """Minimise the sum of squared errors plus ``penalty`` times the squared coefficients."""
    gram, target_cov = moments.standardised()
    regularised_gram = gram + np.eye(len(gram)) * (penalty / moments.rows)
    return LinearFit(np.linalg.solve(regularised_gram, target_cov), moments)


def fit_elastic_net(moments: Moments, l1_share: float) -> LinearFit:
    """Minimise :meth:`LinearFit.objective` by coordinate descent (Friedman et al., 2010)."""
    gram, target_cov = moments.standardised()
    weights = np.zeros(len(gram))
    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        for i in np.flatnonzero(moments.scale):
            residual_cov = target_cov[i] - gram[i] @ weights + gram[i, i] * weights[i]
            soft_thresholded = residual_cov - min(
                max(residual_cov, -l1_share), l1_share
            )
            weights[i] = soft_thresholded / (gram[i, i] + 1 - l1_share)
        if np.abs(weights - prev_weights).max() <= _CONVERGENCE_TOLERANCE * max(
            np.abs(weights).max(), 1.0
        ):
            return LinearFit(weights, moments)
    raise ArithmeticError(
        f"Coordinate descent did not converge in {_MAX_SWEEPS} sweeps."
    )


def _task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group_moments: dict[int, Moments] = {}
    for batch in batches:
        batch = batch.sort_by("group")
        groups, offsets = np.unique(as_vector(batch, "group"), return_index=True)
        matrices = np.split(as_matrix(batch, [*MODEL_INPUTS, TARGET]), offsets[1:])
        for group, matrix in zip(groups.tolist(), matrices):
            moments = Moments.of(matrix)
            group_moments[group] = (
                group_moments[group].merged(moments)
                if group in group_moments
                else moments
            )
    if group_moments:
        yield pa.RecordBatch.from_pylist(
            [m.as_record(group) for group, m in group_moments.items()]
        )


def _moments_by(rows: DataFrame, group: Column):
    keyed_df = rows.select(group.cast("bigint").alias("group"), *MODEL_INPUTS, TARGET)
    return keyed_df.mapInArrow(_task_moments, _MOMENTS_SCHEMA).groupBy("group")


def pooled_moments(rows: DataFrame) -> Moments | None:
    """Compute the moments over all rows. Return None if the input is empty."""

    def merge_moments(
        group: tuple[pa.Scalar, ...], partial_moments: pa.Table
    ) -> pa.Table:
        merged = Moments.from_records(partial_moments.to_pylist())
        return pa.Table.from_pylist([merged.as_record(group[0].as_py())])

    grouped = _moments_by(rows, F.spark_partition_id() % _POOLING_GROUPS)
    records = grouped.applyInArrow(merge_moments, _MOMENTS_SCHEMA).collect()
    return Moments.from_records(records) if records else None


def fit_sparse_models(train: DataFrame) -> DataFrame:
    """Fit pooled lasso and elastic-net models, and return their terms and objective values."""
    records = []
    if moments := pooled_moments(train):
        for model_name, l1_share in L1_SHARES.items():
            fit = fit_elastic_net(moments, l1_share)
            objective = fit.objective(l1_share)
            records += [
                (model_name, *term, objective, moments.rows)
                for term in zip(TERMS, fit.terms)
            ]
    schema = "model string, term string, coefficient double, objective double, train_rows bigint"
    return create_small_dataframe(train.sparkSession, records, schema)


def fit_ridge_per_zone(train: DataFrame) -> DataFrame:
    """Fit a separate ridge model for each zone, returning one row per zone."""

    def fit_zone(
        zone_key: tuple[pa.Scalar, ...], partial_moments: pa.Table
    ) -> pa.Table:
        fit = fit_ridge(Moments.from_records(partial_moments.to_pylist()))
        metadata = {ZONE: zone_key[0].as_py(), "train_rows": fit.moments.rows}
        arrays = {"terms": fit.terms, "mean": fit.moments.mean, "slopes": fit.slopes}
        return pa.Table.from_pylist([{**metadata, **arrays}])

    schema = f"""{ZONE} bigint, train_rows bigint,
        terms array<double>, mean array<double>, slopes array<double>"""
    return _moments_by(train, F.col(ZONE)).applyInArrow(fit_zone, schema)


def terms_with_mae(models_df: DataFrame, eval_df: DataFrame) -> DataFrame:
    """Return the terms of :func:`fit_ridge_per_zone` with each zone's validation and holdout MAE."""
    metrics_df = (
        lookup_join(eval_df, models_df.select(ZONE, "mean", "slopes"), [ZONE])
        .withColumn(PREDICTION, _prediction(F.col("mean"), F.col("slopes")))
        .groupBy(ZONE)
        .agg(*split_error_aggregates())
    )
    terms = F.explode(F.map_from_arrays(F.lit(TERMS), "terms")).alias(
        "term", "coefficient"
    )
    return models_df.join(metrics_df, ZONE, "left").select(
        ZONE, terms, "train_rows", "val_mae", "hold_mae"
    )
