"""Forecast how many answers each recent answerer will post in the next four weeks."""

from pyspark.sql import DataFrame

from tallyweek.models.training import (
    materialize_user_activity,
    future_sum_sql,
    before,
    fit,
    predict,
    build_snapshots,
)
from tallyweek.runtime.scratch import materialize

HORIZON_WEEKS = 4
RECENT_WEEKS = 52

# Training snapshot offsets, in weeks before the cutoff. Every label is fully observed by the cutoff.
_TRAINING_LAGS = range(HORIZON_WEEKS, 7 * HORIZON_WEEKS, HORIZON_WEEKS)

_FEATURES = (
    *(f"ln(1 + {before('answer', weeks)})" for weeks in (1, 2, 4, 8, 13, 26, 52)),
    *(f"pow(ln(1 + {before('answer', weeks)}), 2)" for weeks in (4, 13, 52)),
    *(f"ln(1 + {before('question', weeks)})" for weeks in (2, 13)),
    f"ln(1 + {before('a_upvote + a_accept', 4)})",
    f"{before('sign(answer)', 13)} / 13",
    before("IF(posts > 0, ln(ago), NULL)", aggregate="min"),
    before("IF(posts > 0, ln(ago), NULL)", aggregate="max"),
)


def answer_forecasts(posts: DataFrame, events: DataFrame, model_path: str) -> DataFrame:
    """Return (user_id, previous_answers, actual_answers, forecast_answers), holding out the last four weeks.

    The model is linear in ln(1 + answers), so a few prolific users do not dominate the fit. Each forecast
    is capped at the user's highest past weekly answer count times ``HORIZON_WEEKS``.
    """
    activity, last_week = materialize_user_activity(posts, events)
    cutoff = last_week - HORIZON_WEEKS + 1
    snapshots = build_snapshots(
        activity,
        [cutoff - lag for lag in (0, *_TRAINING_LAGS)],
        _FEATURES,
        f"{before('answer', RECENT_WEEKS)} AS recent_answers",
        f"{before('answer', HORIZON_WEEKS)} AS previous_answers",
        f"{before('answer', aggregate='max')} * {HORIZON_WEEKS} AS most_answers",
        f"{future_sum_sql('answer', HORIZON_WEEKS)} AS actual_answers",
    )
    snapshots = materialize(snapshots.filter("recent_answers > 0"))
    train_df = snapshots.filter(f"cutoff < {cutoff}").selectExpr(
        "features", "ln(1 + actual_answers) AS label"
    )
    model = fit(train_df, len(_FEATURES), "gaussian", model_path)
    return predict(model, snapshots.filter(f"cutoff = {cutoff}")).selectExpr(
        "user_id",
        "previous_answers",
        "actual_answers",
        "least(greatest(expm1(prediction), 0D), most_answers) AS forecast_answers",
    )


def forecast_quality(forecasts: DataFrame) -> dict:
    """Compute the mean squared log error of the model and of a naive baseline that repeats the previous four weeks."""
    msle_template = "avg(pow(log1p({}) - log1p(actual_answers), 2))"
    metrics = forecasts.selectExpr(
        "count(*) AS users",
        f"{msle_template.format('forecast_answers')} AS model_error",
        f"{msle_template.format('previous_answers')} AS repeat_error",
    )
    return metrics.first().asDict()
