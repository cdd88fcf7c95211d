"""Jobs that train and apply a model, then save it with its results and evaluation metrics."""

from collections.abc import Callable
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyweek.models import acceptance, dropout, forecast, patterns, roles, states
from tallyweek.plans.timeseries import read_panel
from tallyweek.runtime.files import write_report
from tallyweek.runtime.scratch import output_folder
from tallyweek.site import MIN_REPUTATION
from tallyweek.sources.tables import SiteData, write_table


def predict_user_dropout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict which recently active users stop posting for six months; return predictions with actuals."""
    return _backtest(
        spark,
        data_dir,
        out_dir,
        "dropout",
        dropout.dropout_predictions,
        dropout.dropout_quality,
    )


def forecast_user_answers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each recent answerer's answer count over a four-week horizon; return forecasts with actuals."""
    return _backtest(
        spark,
        data_dir,
        out_dir,
        "forecast",
        forecast.answer_forecasts,
        forecast.forecast_quality,
    )


def predict_accepted_answer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each question's accepted answer from timing and answerer history features."""
    return _backtest(
        spark,
        data_dir,
        out_dir,
        "acceptance",
        acceptance.acceptance_predictions,
        acceptance.acceptance_quality,
    )


def cluster_user_roles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_rep: int = MIN_REPUTATION,
    seed: int = 0,
) -> DataFrame:
    """Cluster established posters into five roles, and write each cluster's size and mean."""
    data = SiteData(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    assignments, metrics = roles.user_roles(
        data.established(min_rep), data.posts(), data.events(), seed=seed
    )
    write_table(roles.role_summary(assignments), out_dir, "roles")
    write_report(spark, out_dir, "roles", metrics)
    return assignments


def factor_answer_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_rep: int = MIN_REPUTATION,
) -> DataFrame:
    """Extract the top five temporal factors of answer activity, write per-user scores and return the loadings."""
    data = SiteData(spark, data_dir)
    factors = patterns.answer_patterns(data.established(min_rep), data.posts())
    write_table(factors.scores, output_folder(spark, out_dir), "pattern_scores")
    return factors.loadings


def activity_state_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_rep: int = MIN_REPUTATION,
) -> DataFrame:
    """Label each established poster's weeks as dormant, casual or intense, and report the fitted model."""
    sequences = states.build_observation_sequences(read_panel(spark, data_dir, min_rep))
    model, log_likelihoods = states.train(sequences)
    model_report = {
        name: probabilities.tolist() for name, probabilities in asdict(model).items()
    } | {
        "states": states.STATES,
        "post_levels": states.POST_LEVELS,
        "feedback_levels": states.FEEDBACK_LEVELS,
        "log_likelihoods": log_likelihoods,
        "converged_after": len(log_likelihoods),
        "tolerance": states.TOLERANCE,
    }
    write_report(spark, output_folder(spark, out_dir), "activity_states", model_report)
    return states.decode_weekly_states(sequences, model)


def _backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    name: str,
    predict_fn: Callable[[DataFrame, DataFrame, str], DataFrame],
    evaluate_fn: Callable[[DataFrame], dict],
) -> DataFrame:
    """Save a timestamped model under ``models``, write its held-out ``<name>_predictions`` and report metrics."""
    out_dir = output_folder(spark, out_dir)
    data = SiteData(spark, data_dir)
    model_path = f"{out_dir}/models/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    predictions = predict_fn(data.posts(), data.events(), model_path)
    output_df = write_table(predictions, out_dir, f"{name}_predictions")
    write_report(spark, out_dir, name, evaluate_fn(output_df))
    return output_df
