"""Shared helpers for model fitting and point-in-time features of user activity."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweek.operators.facts import filter_real_users
from tallyweek.operators.frames import union_by_name
from tallyweek.operators.weekly import weekly_activity
from tallyweek.runtime.scratch import materialize_with_metric

Model = GeneralizedLinearRegressionModel

# Lower bound on the L2 (ridge) penalty, which is otherwise 1 / (number of training rows).
_MIN_PENALTY = 1e-4


def feature_array(feature_exprs: Sequence[str]) -> Column:
    """Assemble SQL expressions into a ``features`` array column, replacing nulls with 0."""
    return F.expr(
        f"array({', '.join(f'coalesce(double({expr}), 0D)' for expr in feature_exprs)}) AS features"
    )


def fit(examples: DataFrame, feature_count: int, family: str, model_path: str) -> Model:
    """Fit a GLM to (features, label), save it to ``model_path`` (which must not exist) and return the reloaded model.

    Two all-zero examples, labelled 0 and 1, act as a weak prior. This keeps the coefficients finite for a
    new site with no history or only one label value.
    """
    prior_df = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {feature_count}) AS features", "double(id) AS label"
    )
    train_df = _with_feature_vector(
        union_by_name(
            examples.selectExpr("features", "double(label) AS label"), prior_df
        )
    )
    penalty = max(1 / train_df.count(), _MIN_PENALTY)
    GeneralizedLinearRegression(family=family, regParam=penalty).fit(train_df).save(
        model_path
    )
    return Model.load(model_path)


def predict(model: Model, df: DataFrame) -> DataFrame:
    """Add the model's ``prediction`` column and drop ``features``."""
    return model.transform(_with_feature_vector(df)).drop("features")


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("features")))


def materialize_user_activity(
    posts: DataFrame, events: DataFrame
) -> tuple[DataFrame, int]:
    """Return materialized weekly activity for all real users, and the latest week with any post."""
    last_week_expr = F.expr("coalesce(max(IF(posts > 0, week_id, NULL)), -1)")
    activity, last_week = materialize_with_metric(
        weekly_activity(posts, events), last_week_expr
    )
    return filter_real_users(activity), last_week


def build_snapshots(
    activity: DataFrame,
    cutoffs: Sequence[int],
    feature_exprs: Sequence[str],
    *outcome_exprs: str,
) -> DataFrame:
    """Evaluate the feature and outcome SQL aggregates, returning one row per user and cutoff week.

    Expressions can use the weekly activity columns and ``ago``, which is 1 in the week before the cutoff and 0 or
    less from the cutoff on. Features built with ``before`` therefore cannot leak data from the prediction window.
    """
    exploded_df = activity.selectExpr(
        "*", f"explode(array({', '.join(map(str, cutoffs))})) AS cutoff"
    )
    grouped_activity = exploded_df.selectExpr("*", "cutoff - week_id AS ago").groupBy(
        "user_id", "cutoff"
    )
    return grouped_activity.agg(
        feature_array(feature_exprs), *map(F.expr, outcome_exprs)
    )


def before(expr: str, weeks: int | None = None, aggregate: str = "sum") -> str:
    """Build SQL that aggregates ``expr`` over the ``weeks`` before the cutoff (all history if None), or 0 if empty."""
    in_lookback = "ago >= 1" if weeks is None else f"ago BETWEEN 1 AND {weeks}"
    return f"coalesce({aggregate}(IF({in_lookback}, {expr}, NULL)), 0)"


def future_sum_sql(expr: str, weeks: int) -> str:
    """Build SQL that sums ``expr`` over the first ``weeks`` weeks starting at the cutoff."""
    return f"sum(IF(ago BETWEEN {1 - weeks} AND 0, {expr}, 0))"
