"""Infer engagement states with a hidden Markov model over the weekly panel, trained with Baum-Welch.

Each week is discretized into one symbol combining a posting level and a feedback level, which prevents a
state from overfitting to an outlier. Each iteration sums expected counts over the user sequences in each
partition, and only the totals (a few dozen values) are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweek.operators.panel import Panel
from tallyweek.operators.weekly import POST_METRICS, VOTE_METRICS
from tallyweek.runtime.scratch import materialize

STATES = ("dormant", "casual", "intense")

# Inclusive lower bound on the weekly count for each level.
POST_LEVELS = (0, 1, 2, 4)
FEEDBACK_LEVELS = (0, 3, 10)

# Training stops when the relative log-likelihood improvement is at or below this threshold.
TOLERANCE = 1e-4

_PSEUDO_COUNT = 0.01
_MAX_WEEKS_PER_CHUNK = 1_000_000


@dataclass(frozen=True)
class StateModel:
    """HMM parameters: initial (``first``), transition (``moves``) and emission (``symbols``) probabilities."""

    first: np.ndarray
    moves: np.ndarray
    symbols: np.ndarray

    @classmethod
    def initial(cls) -> "StateModel":
        """Initialize with strong self-transitions and emissions that range from mostly low levels to uniform."""
        levels = np.add.outer(
            range(len(POST_LEVELS)), range(len(FEEDBACK_LEVELS))
        ).ravel()
        emission_weights = np.array([decay**levels for decay in (0.02, 0.3, 1.0)])
        return cls.from_counts(
            np.ones(len(STATES)), 1 + 17 * np.eye(len(STATES)), emission_weights
        )

    @classmethod
    def from_counts(cls, *count_arrays: np.ndarray) -> "StateModel":
        return cls(
            *(counts / counts.sum(axis=-1, keepdims=True) for counts in count_arrays)
        )

    def by_activity(self) -> "StateModel":
        """Return an equivalent model with states sorted by expected posting activity, matching ``STATES``."""
        order = np.argsort(
            self.symbols @ np.repeat(POST_LEVELS, len(FEEDBACK_LEVELS)), kind="stable"
        )
        return StateModel(
            self.first[order], self.moves[np.ix_(order, order)], self.symbols[order]
        )

    def smooth(self, observations: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Run the scaled forward-backward algorithm on observations of shape (weeks, users).

        Return posterior state probabilities per week and user, expected transition counts and the log-likelihood.
        """
        emission_probs = self.symbols.T[observations]
        posteriors = np.empty_like(emission_probs)
        scales = np.empty((*observations.shape, 1))
        predicted_probs = self.first
        for week, week_emission_probs in enumerate(emission_probs):
            joint_probs = predicted_probs * week_emission_probs
            scales[week] = joint_probs.sum(axis=1, keepdims=True)
            posteriors[week] = joint_probs / scales[week]
            predicted_probs = posteriors[week] @ self.moves
        transition_weights = np.zeros_like(self.moves)
        beta = np.ones_like(emission_probs[0])
        for week in range(len(emission_probs) - 1, 0, -1):
            message = emission_probs[week] * beta / scales[week]
            transition_weights += posteriors[week - 1].T @ message
            beta = message @ self.moves.T
            posteriors[week - 1] *= beta
        return posteriors, transition_weights * self.moves, np.log(scales).sum()


def build_observation_sequences(panel: Panel) -> DataFrame:
    """Return (user_id, symbol) with an array of one symbol per week, materialized for reuse across iterations."""

    def build_level_sql(metrics, lower_bounds: tuple[int, ...]) -> str:
        return " + ".join(
            f"int({' + '.join(metrics)} >= {bound})" for bound in lower_bounds[1:]
        )

    symbol_sql = f"({build_level_sql(POST_METRICS, POST_LEVELS)}) * {len(FEEDBACK_LEVELS)} + {build_level_sql(VOTE_METRICS, FEEDBACK_LEVELS)}"
    encoded_panel = replace(
        panel, activity=panel.activity.withColumn("symbol", F.expr(symbol_sql))
    )
    sequences = encoded_panel.by_user(["symbol"]).select(
        "user_id", encoded_panel.line("symbol").alias("symbol")
    )
    return materialize(sequences.filter(F.lit(panel.week_count > 0)))


def train(sequences: DataFrame) -> tuple[StateModel, list[float]]:
    """Fit the HMM to observation sequences until convergence; also return the log-likelihood before each iteration."""
    model, log_likelihoods = StateModel.initial(), []
    while True:
        *count_arrays, log_likelihood = _expected_counts(sequences, model)
        model = StateModel.from_counts(
            *(counts + _PSEUDO_COUNT for counts in count_arrays)
        )
        log_likelihoods.append(log_likelihood)
        if len(log_likelihoods) > 1 and log_likelihood - log_likelihoods[
            -2
        ] <= TOLERANCE * abs(log_likelihood):
            return model.by_activity(), log_likelihoods


def decode_weekly_states(sequences: DataFrame, model: StateModel) -> DataFrame:
    """Return (user_id, week_id, state, state_probability) by posterior decoding of each user's full sequence."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for user_ids, observations in _iter_sequence_chunks(batches):
            posteriors = (
                model.smooth(observations)[0].swapaxes(0, 1).reshape(-1, len(STATES))
            )
            yield pa.record_batch(
                {
                    "user_id": np.repeat(user_ids, len(observations)),
                    "week_id": np.tile(np.arange(len(observations)), len(user_ids)),
                    "state": pa.array(STATES).take(posteriors.argmax(axis=1)),
                    "state_probability": posteriors.max(axis=1).clip(max=1),
                }
            )

    return sequences.mapInArrow(
        decode, "user_id bigint, week_id bigint, state string, state_probability double"
    )


def _expected_counts(
    sequences: DataFrame, model: StateModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Run the E-step: return expected initial state, transition and emission counts, and the log-likelihood."""
    split_indices = np.cumsum([model.first.size, model.moves.size, model.symbols.size])

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(split_indices[-1] + 1)
        for _, observations in _iter_sequence_chunks(batches):
            posteriors, transitions, log_likelihood = model.smooth(observations)
            state_weights = posteriors.reshape(-1, len(STATES)).T
            emissions = [
                np.bincount(observations.ravel(), weights, model.symbols.shape[1])
                for weights in state_weights
            ]
            sums += np.concatenate(
                [
                    posteriors[0].sum(axis=0),
                    transitions.ravel(),
                    *emissions,
                    [log_likelihood],
                ]
            )
        yield pa.record_batch({"place": np.arange(len(sums)), "amount": sums})

    totals = np.zeros(split_indices[-1] + 1)
    partial_sums = sequences.mapInArrow(
        compute_partial_counts, "place bigint, amount double"
    )
    for index, total in partial_sums.groupBy("place").sum("amount").collect():
        totals[index] = total
    initial_counts, transitions, emissions, (log_likelihood,) = np.split(
        totals, split_indices
    )
    return (
        initial_counts,
        transitions.reshape(model.moves.shape),
        emissions.reshape(model.symbols.shape),
        float(log_likelihood),
    )


def _iter_sequence_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield size-bounded chunks of user ids and their observations, shaped (weeks, users)."""
    for batch in batches:
        observations = batch["symbol"].flatten().to_numpy().reshape(batch.num_rows, -1)
        chunk_size = max(_MAX_WEEKS_PER_CHUNK // observations.shape[1], 1)
        for start in range(0, batch.num_rows, chunk_size):
            yield batch["user_id"].to_numpy()[start : start + chunk_size], observations[
                start : start + chunk_size
            ].T.copy()
