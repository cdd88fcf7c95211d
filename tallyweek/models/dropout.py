"""Predict dropout (churn): which recently active users will not post in the next 26 weeks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweek.models.training import (
    materialize_user_activity,
    future_sum_sql,
    before,
    fit,
    predict,
    build_snapshots,
)
from tallyweek.runtime.scratch import materialize

HORIZON_WEEKS = 26

# Training snapshot offsets, in weeks before the cutoff. Every label is fully observed by the cutoff.
_TRAINING_LAGS = (26, 39, 52)

_FEATURES = (
    *(f"ln(1 + {before('posts', weeks)})" for weeks in (4, 13, 26, 52, None)),
    *(f"ln(1 + {before('events', weeks)})" for weeks in (4, 26)),
    *(
        f"ln(1 + {before(expr, 26)})"
        for expr in ("sign(posts)", "answer", "a_accept", "a_downvote + q_downvote")
    ),
    before("IF(posts > 0, ago / 26, NULL)", aggregate="min"),
    before("IF(posts > 0, ln(ago), NULL)", aggregate="min"),
    before("IF(posts > 0, ln(ago), NULL)", aggregate="max"),
)

_SCORE_STEPS = 10_000


def dropout_predictions(
    posts: DataFrame, events: DataFrame, model_path: str
) -> DataFrame:
    """Return (user_id, recent_posts, dropped_out, dropout_probability), holding out the last ``HORIZON_WEEKS``.

    A logistic regression is trained at earlier cutoffs on posting volume, recency, tenure and feedback
    received. It scores users who posted in the 26 weeks before the final cutoff.
    """
    activity, last_week = materialize_user_activity(posts, events)
    cutoff = last_week - HORIZON_WEEKS + 1
    snapshots = build_snapshots(
        activity,
        [cutoff - lag for lag in (0, *_TRAINING_LAGS)],
        _FEATURES,
        f"{before('posts', HORIZON_WEEKS)} AS recent_posts",
        f"{future_sum_sql('posts', HORIZON_WEEKS)} = 0 AS dropped_out",
    )
    snapshots = materialize(snapshots.filter("recent_posts > 0"))
    train_df = snapshots.filter(f"cutoff < {cutoff}").withColumnRenamed(
        "dropped_out", "label"
    )
    model = fit(train_df, len(_FEATURES), "binomial", model_path)
    return predict(model, snapshots.filter(f"cutoff = {cutoff}")).selectExpr(
        "user_id", "recent_posts", "dropped_out", "prediction AS dropout_probability"
    )


def dropout_quality(predictions: DataFrame) -> dict:
    """Approximate ROC AUC from a fine-grained score histogram, and report calibration (expected vs. actual dropouts)."""
    histogram = predictions.groupBy(
        F.floor(F.col("dropout_probability") * _SCORE_STEPS)
    ).agg(
        F.expr("count_if(dropped_out)"),
        F.expr("count_if(NOT dropped_out)"),
        F.sum("dropout_probability"),
    )
    positives = negatives = concordant_pairs = expected = 0
    for _, bin_positives, bin_negatives, bin_expected in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        expected = expected + bin_expected
    return {
        "users": positives + negatives,
        "dropouts": positives,
        "expected_dropouts": expected,
        "area_under_roc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    }
