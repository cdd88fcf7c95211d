"""Predict which of a question's competing answers will be accepted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweek.models.training import feature_array, fit, predict
from tallyweek.operators.facts import answers, questions, filter_valid_time
from tallyweek.operators.frames import union_by_name
from tallyweek.operators.ordering import join_totals_as_of
from tallyweek.operators.skew import estimate_hot_keys, skew_join
from tallyweek.operators.weekly import latest_week
from tallyweek.runtime.scratch import materialize, materialize_counted
from tallyweek.site import ANSWER

HELD_OUT_WEEKS = 52

_FEEDBACK_EVENT_TYPES = {
    "upvotes": "upvote",
    "downvotes": "downvote",
    "accepts": "accept",
}
_HISTORY_METRICS = ("points", "answers", *_FEEDBACK_EVENT_TYPES)

_FEATURES = (
    "ln(rivals)",
    "at = first_at",
    "at = last_at",
    "ln(1 + greatest(unix_seconds(at) - unix_seconds(asked_at), 0) / 60)",
    "ln(1 + (unix_seconds(at) - unix_seconds(first_at)) / 60)",
    "ln(1 + (unix_seconds(last_at) - unix_seconds(at)) / 60)",
    "user_id = asker_id",
    "user_id IS NULL",
    *(f"ln(1 + greatest({metric}, 0))" for metric in _HISTORY_METRICS),
    *(f"ln((1 + {metric}) / (2 + answers))" for metric in ("upvotes", "accepts")),
)


def get_competing_answers(posts: DataFrame) -> DataFrame:
    """Return answers to questions with multiple answers, one of them accepted. Ignore posts with invalid timestamps."""
    answers_df = filter_valid_time(answers(posts), "created_at").selectExpr(
        "post_id", "parent_id AS question_id", "user_id", "created_at AS at"
    )
    questions_df = filter_valid_time(questions(posts), "created_at").selectExpr(
        "post_id AS question_id",
        "accepted_answer_id",
        "user_id AS asker_id",
        "created_at AS asked_at",
        "week_id",
    )
    answer_keys = answers_df.selectExpr("question_id", "post_id AS accepted_answer_id")
    answer_stats = answers_df.groupBy("question_id").agg(
        F.count("*").alias("rivals"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
    )
    eligible_questions = questions_df.join(
        answer_keys, answer_keys.columns, "left_semi"
    ).join(answer_stats.filter("rivals > 1"), "question_id")
    return skew_join(
        answers_df, eligible_questions, ["question_id"], spread_by=["post_id"]
    )


def acceptance_predictions(
    posts: DataFrame, events: DataFrame, model_path: str
) -> DataFrame:
    """Return (answer_id, question_id, is_accepted, accept_probability) for eligible questions of the last 52 weeks.

    A logistic regression trained on earlier questions scores each competing answer using its timing and its
    author's history strictly before it was posted. The odds are then normalized to sum to 1 per question.
    """
    feedback_exprs = [
        f"int(post_type_id = {ANSWER} AND rep_text = '{event_type}') AS {metric}"
        for metric, event_type in _FEEDBACK_EVENT_TYPES.items()
    ]
    history = union_by_name(
        filter_valid_time(events, "event_time").selectExpr(
            "user_id", "event_time AS at", "rep_delta AS points", *feedback_exprs
        ),
        filter_valid_time(answers(posts), "created_at").selectExpr(
            "user_id", "created_at AS at", "1 AS answers"
        ),
    )
    examples = join_totals_as_of(
        materialize(get_competing_answers(posts)),
        history,
        "at",
        dict.fromkeys(_HISTORY_METRICS, F.sum),
    )
    examples, example_count = materialize_counted(
        examples.fillna(0, list(_HISTORY_METRICS))
        .withColumn("label", F.expr("post_id = accepted_answer_id"))
        .select("post_id", "question_id", "week_id", "label", feature_array(_FEATURES))
    )
    is_held_out = f"week_id > {latest_week(posts) - HELD_OUT_WEEKS}"
    model = fit(
        examples.filter(f"NOT {is_held_out}"), len(_FEATURES), "binomial", model_path
    )

    # The epsilon keeps the odds positive and finite when the predicted probability is exactly 0 or 1.
    odds_expr = "(prediction + 1e-9) / (1 - prediction + 1e-9) AS odds"
    scored_df = predict(model, examples.filter(is_held_out)).selectExpr("*", odds_expr)
    odds_totals = scored_df.groupBy("question_id").agg(F.sum("odds").alias("all_odds"))
    hot_keys = estimate_hot_keys(examples, ["question_id"], example_count)
    return skew_join(
        scored_df, odds_totals, ["question_id"], ["post_id"], hot=hot_keys
    ).selectExpr(
        "post_id AS answer_id",
        "question_id",
        "label AS is_accepted",
        "odds / all_odds AS accept_probability",
    )


def acceptance_quality(predictions: DataFrame) -> dict:
    """Compute top-1 accuracy across questions, along with a random-guess baseline."""
    question_results = predictions.groupBy("question_id").agg(
        F.expr("min_by(is_accepted, struct(-accept_probability, answer_id)) AS hit"),
        F.expr("count(*) AS rivals"),
    )
    metrics = question_results.selectExpr(
        "count(*) AS contests",
        "avg(int(hit)) AS hit_rate",
        "avg(1 / rivals) AS guess_rate",
    )
    return metrics.first().asDict()
