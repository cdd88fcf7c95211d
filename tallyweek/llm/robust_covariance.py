"""Minimum covariance determinant (MCD) estimation for many groups of points (Rousseeuw and Van Driessen, 1999).

The estimate is the mean and covariance of the most tightly clustered fraction of a group, so the remaining points
cannot affect it, however extreme they are. It is computed with concentration steps (C-steps): select the points
closest to the current estimate and refit. A C-step never increases the determinant.

Each group is hash-partitioned into blocks of bounded size, and many random starts are tried on its first block. The
best is then refined on all points: each block computes the moments of its own closest fraction, and their sum is the
next estimate. A final reweighting step includes every point that is not a clear outlier.

Every covariance is ridge-regularized (Boudt, Rousseeuw, Vanduffel and Verdonck, 2020). Otherwise, a feature that is
constant for most points would have zero variance, and any deviation in it would give an infinite distance.
"""

import math
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweek.functions.values import total
from tallyweek.operators.frames import union_by_name
from tallyweek.operators.skew import estimate_hot_keys, skew_join
from tallyweek.runtime.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metric,
    release,
)

# Average number of points per block, each of which is processed by one Python call.
BLOCK_POINTS = 2048

_STARTS, _FINALISTS = 40, 5

# Fraction of a normal distribution retained by the reweighting step.
_REWEIGHTED = 0.975


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    if x <= 0:
        return 0.0
    terms = range(int(2 * x) + 60)
    return math.fsum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in terms
    )


def chi_square_quantile(share: float, dof: int) -> float:
    """Compute the inverse of ``chi_square_cdf`` to six decimal places."""
    grid = range((4 * dof + 100) * 10**6)
    return bisect_left(grid, share, key=lambda i: chi_square_cdf(i / 1e6, dof)) / 1e6


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator that fits the tightest ``support`` fraction of a group, to a log-determinant ``tolerance``.

    A moment matrix sums the outer products of points with a 1 prepended, so it also holds the count and the sums.
    Methods that take moments also accept a batch of matrices, which vectorizes the random starts.
    """

    dimensions: int
    support: float = 0.75
    ridge: float = 1.0
    tolerance: float = 1e-4

    def __post_init__(self):
        if not 0.5 <= self.support < 1 or self.ridge <= 0 or self.tolerance <= 0:
            raise ValueError(
                "the support must be from 0.5 to below 1, and the ridge and the tolerance positive"
            )

    def search(self, points: np.ndarray) -> np.ndarray:
        """Run C-steps from many small random subsets and return the moments with the lowest covariance determinant."""
        subsets = points[
            np.random.default_rng(0).integers(
                len(points), size=(_STARTS, self.dimensions + 1)
            )
        ]
        moments = self.concentrated(
            points, self.concentrated(points, _moments(subsets))
        )
        moments = moments[np.argsort(self.volume(moments))[:_FINALISTS]]
        prev_log_dets = math.inf
        while (
            np.max(prev_log_dets - (log_dets := self.volume(moments))) >= self.tolerance
        ):
            moments = self.concentrated(points, moments)
            prev_log_dets = log_dets
        return moments[np.argmin(log_dets)]

    def concentrated(self, points: np.ndarray, moments: np.ndarray) -> np.ndarray:
        """Run one C-step, returning the moments of the points closest to the current estimate."""
        subset_size = math.ceil(self.support * len(points))
        return _moments(
            points[
                np.argpartition(self._distances(points, moments), subset_size - 1)[
                    ..., :subset_size
                ]
            ]
        )

    def reweighting(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return the final reweighting step: a function that computes the moments of all but the clear outliers."""
        correction = self.stretch(self.support)
        threshold = chi_square_quantile(_REWEIGHTED, self.dimensions)
        return lambda points, moments: _moments(
            points[self._distances(points, moments, correction) <= threshold]
        )

    def stretch(self, share: float) -> float:
        """Return the consistency correction for a covariance fitted to a normal distribution's central ``share``."""
        return share / chi_square_cdf(
            chi_square_quantile(share, self.dimensions), self.dimensions + 2
        )

    def shape(
        self, moments: np.ndarray, correction: float = 1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the center (a row vector) and whitening matrix (inverse of the covariance's lower Cholesky factor)."""
        means = moments / moments[..., :1, :1]
        covariance = means[..., 1:, 1:] - means[..., 1:, :1] * means[..., :1, 1:]
        regularized = correction * covariance + self.ridge * np.eye(self.dimensions)
        return means[..., :1, 1:], np.linalg.inv(np.linalg.cholesky(regularized))

    def volume(self, moments: np.ndarray) -> np.ndarray:
        """Return the log-determinant of the covariance."""
        return -2 * np.linalg.slogdet(self.shape(moments)[1])[1]

    def square(self, moments: np.ndarray) -> np.ndarray:
        return moments.reshape(self.dimensions + 1, -1)

    def _distances(
        self, points: np.ndarray, moments: np.ndarray, correction: float = 1.0
    ) -> np.ndarray:
        center, whitening = self.shape(moments, correction)
        return np.square((points - center) @ whitening.swapaxes(-1, -2)).sum(axis=-1)


def fit_groups(
    points: DataFrame, estimator: RobustCovariance, min_points: int = 1
) -> DataFrame:
    """Fit each group in ``points`` (group, lot, point) and return a materialized table (group, center, whitening).

    The input is read twice. ``lot`` is a hash that differs between the rows of a group. ``whitening`` is the matrix
    from ``shape`` in row-major order. Groups with fewer than ``min_points`` points are skipped, and every other group
    stops iterating as soon as it converges.
    """
    blocks_df, block_count = materialize_counted(_build_blocks(points, min_points))
    hot_keys = estimate_hot_keys(
        blocks_df, ["group"], block_count * BLOCK_POINTS, weight=str(BLOCK_POINTS)
    )
    log_det = _apply_array_udf(
        lambda moments: [estimator.volume(estimator.square(moments))], "moments"
    )[0]
    sums_sql = ", ".join(
        f"sum(part[{i}])" for i in range((estimator.dimensions + 1) ** 2)
    )

    def apply_per_block(
        step_fn: Callable[..., np.ndarray], *moment_columns: str
    ) -> Column:
        def process_block(values: np.ndarray, *flat_moments: np.ndarray) -> np.ndarray:
            return step_fn(
                values.reshape(-1, estimator.dimensions),
                *map(estimator.square, flat_moments),
            ).ravel()

        return _apply_array_udf(process_block, "values", *moment_columns)

    def aggregate_moments(
        estimates_df: DataFrame, step_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> DataFrame:
        partials_df = skew_join(
            blocks_df, estimates_df, ["group"], ["block"], hot=hot_keys
        )
        partials_df = partials_df.select(
            "group", "volume", apply_per_block(step_fn, "moments").alias("part")
        )
        return partials_df.groupBy("group").agg(
            F.expr(f"array({sums_sql}) AS moments"), F.expr("min(volume) AS before")
        )

    estimates_df = blocks_df.filter("block = 0").select(
        "group", apply_per_block(estimator.search).alias("moments"), "is_split"
    )
    is_active, iteration_dfs = F.col("is_split"), []
    while True:
        flagged_df = estimates_df.withColumn("volume", log_det).withColumn(
            "is_open", is_active
        )
        iteration_df, active_count = materialize_with_metric(
            flagged_df, F.count_if("is_open")
        )
        iteration_dfs.append(iteration_df)
        if not active_count:
            break
        estimates_df = aggregate_moments(
            iteration_df.filter("is_open"), estimator.concentrated
        )
        is_active = F.col("before") - F.col("volume") >= estimator.tolerance

    converged_df = union_by_name(
        *(
            df.filter("NOT is_open").select("group", "moments", "volume")
            for df in iteration_dfs
        )
    )
    fitted_df = materialize(
        _with_center_and_whitening(
            aggregate_moments(converged_df, estimator.reweighting()), estimator
        )
    )
    release(blocks_df, *iteration_dfs)
    return fitted_df


def squared_distance(point_col: str, dimensions: int) -> Column:
    """Compute a point's squared Mahalanobis distance using the center and whitening columns of its row."""
    whitened_exprs = (
        " + ".join(
            f"whitening[{i * dimensions + j}] * ({point_col}[{j}] - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    )
    return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))


def shapley_contributions(point_col: str, dimensions: int) -> Column:
    """Decompose ``squared_distance`` into additive per-feature Shapley values (Mayrhofer and Filzmoser, 2023)."""

    def build_sum_sql(index_name: str, term: str) -> str:
        return f"aggregate(sequence(0, {dimensions - 1}), 0D, (total, {index_name}) -> total + {term})"

    whitened_sql = build_sum_sql(
        "other",
        f"whitening[line * {dimensions} + other] * ({point_col}[other] - center[other])",
    )
    precision_weighted_sql = build_sum_sql(
        "line", f"whitening[line * {dimensions} + own] * {whitened_sql}"
    )
    return F.expr(
        f"transform({point_col}, (value, own) -> (value - center[own]) * {precision_weighted_sql})"
    )


def _build_blocks(points: DataFrame, min_points: int) -> DataFrame:
    group_sizes_df = (
        points.groupBy("group").count().filter(F.col("count") >= min_points)
    )
    group_sizes_df, point_count = materialize_with_metric(
        group_sizes_df, total("count")
    )
    hot_keys = estimate_hot_keys(group_sizes_df, ["group"], point_count, weight="count")
    assigned_df = skew_join(
        points, group_sizes_df, ["group"], ["lot"], hot=hot_keys
    ).selectExpr(
        "group",
        f"pmod(lot, ceil(count / {BLOCK_POINTS})) AS block",
        f"count > {BLOCK_POINTS} AS is_split",
        "point",
    )
    return assigned_df.groupBy("group", "block", "is_split").agg(
        F.expr("flatten(sort_array(collect_list(point))) AS values")
    )


def _with_center_and_whitening(
    reweighted_df: DataFrame, estimator: RobustCovariance
) -> DataFrame:
    correction = estimator.stretch(_REWEIGHTED)
    dims = estimator.dimensions
    flat_params = _apply_array_udf(
        lambda moments: np.vstack(
            estimator.shape(estimator.square(moments), correction)
        ).ravel(),
        "moments",
    )
    return reweighted_df.select("group", flat_params.alias("both")).selectExpr(
        "group",
        f"slice(both, 1, {dims}) AS center",
        f"slice(both, {dims + 1}, {dims * dims}) AS whitening",
    )


def _moments(points: np.ndarray) -> np.ndarray:
    augmented = np.insert(points, 0, 1.0, axis=-1)
    return augmented.swapaxes(-1, -2) @ augmented


def _apply_array_udf(func: Callable[..., np.ndarray], *columns: str) -> Column:
    """Apply ``func`` row by row in an Arrow UDF that maps array<double> columns to one array<double> column."""

    def process_batch(batch: pa.Array) -> pa.Array:
        row_args = zip(
            *(field.to_numpy(zero_copy_only=False) for field in batch.flatten())
        )
        return pa.array([func(*args) for args in row_args], pa.list_(pa.float64()))

    return F.arrow_udf(process_batch, "array<double>")(F.struct(*columns))
