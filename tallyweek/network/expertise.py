"""Expertise scores computed as PageRank over the links from askers to answerers.

If A propagates ``damping`` times each user's value along their links, the ranks are proportional to the
solution of x = 1 + Ax. Dangling nodes (users without outgoing links) need no special handling in this form:
redistributing their rank uniformly only scales the solution. The job tracks an estimate and its residual, the
mass not yet propagated. The maximum residual bounds every score's relative error, so it is the convergence criterion.
"""

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweek.operators.frames import union_by_name
from tallyweek.operators.skew import HotKeys, estimate_hot_keys, skew_join
from tallyweek.runtime.scratch import materialize, materialize_counted, release

DAMPING = 0.85
TOLERANCE = 1e-7

# Each cycle runs this many propagation steps in one Spark query, then combines the last few by least squares.
_STEPS_PER_CYCLE = 14
_COMBINED_STEPS = 6
_TERMS = [f"term_{step}" for step in range(_COMBINED_STEPS + 1)]


def expertise_scores(
    links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return (user_id, answers_given, answers_received, expertise), with scores normalised to sum to 1."""
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    links, link_count = materialize_counted(links)
    endpoints = links.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (source, given, received)"
    )
    users = materialize(
        endpoints.groupBy("source").agg(
            F.expr("sum(given) AS given"), F.expr("sum(received) AS received")
        )
    )
    hot_keys = estimate_hot_keys(links, ["source"], link_count)
    links_with_totals = skew_join(links, users, ["source"], ["target"], hot=hot_keys)
    transitions = materialize(
        union_by_name(
            links_with_totals.selectExpr(
                "source", "target", f"{damping}D * weight / received AS share"
            ),
            users.selectExpr("source", "source AS target"),
        )
    )

    state = users.selectExpr("source", "0D AS estimate", "1D AS residual")
    terms = state
    min_squared_norm = np.inf
    max_residual = 1.0
    while link_count and max_residual > tolerance:
        previous_terms = terms
        terms = materialize(_propagate_residual(state, transitions, hot_keys))
        release(previous_terms)
        weights, min_squared_norm = _solve_term_weights(terms, min_squared_norm)
        state = _update_estimate(terms, weights)
        max_residual = state.selectExpr("max(abs(residual))").first()[0]

    scores = state.selectExpr("source", "estimate + residual AS score")
    return users.join(scores, "source").select(
        F.col("source").alias("user_id"),
        F.col("given").alias("answers_given"),
        F.col("received").alias("answers_received"),
        (F.col("score") / scores.agg(F.sum("score")).scalar()).alias("expertise"),
    )


def _propagate_residual(
    state: DataFrame, transitions: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Propagate the residual for one cycle, keeping the residuals of the last steps in the ``_TERMS`` columns.

    Each user has a self-loop with a null share that carries their state forward. Every step therefore
    references the previous one only once, and the query plan grows linearly.
    """

    def propagate(
        df: DataFrame, carried_exprs: dict[str, str], input_col: str, output_col: str
    ) -> DataFrame:
        agg_exprs = [
            f"sum(IF(share IS NULL, {expr}, 0)) AS {name}"
            for name, expr in carried_exprs.items()
        ]
        agg_exprs.append(
            f"sum(IF(share IS NULL, 0, share * {input_col})) AS {output_col}"
        )
        joined = skew_join(transitions, df, ["source"], ["target"], hot=hot_keys)
        return joined.groupBy(F.expr("target AS source")).agg(*map(F.expr, agg_exprs))

    for _ in range(_STEPS_PER_CYCLE - _COMBINED_STEPS):
        state = propagate(
            state, {"estimate": "estimate + residual"}, "residual", "residual"
        )
    state = state.withColumnRenamed("residual", _TERMS[0])
    for term, next_term in pairwise(_TERMS):
        state = propagate(
            state, {name: name for name in state.columns[1:]}, term, next_term
        )
    return state


def _solve_term_weights(
    terms: DataFrame, min_squared_norm: float
) -> tuple[np.ndarray, float]:
    """Return the term weights for updating the estimate, and the smallest squared residual norm so far.

    Weights of 1 are plain power iteration, which converges slowly on small closed groups of users. Least squares
    on the terms' Gram matrix finds the weights that minimise the residual, as in GMRES. They are used only
    if the squared norm falls below half the previous minimum, so they cannot stall the iteration.
    """
    term_count = len(_TERMS)
    exploded = terms.selectExpr(
        *_TERMS, f"posexplode(array({', '.join(_TERMS)})) AS (step, term)"
    )
    inner_products = exploded.groupBy("step").agg(
        *(F.expr(f"sum(term * {name})") for name in _TERMS)
    )
    gram = np.array(sorted(inner_products.collect()))[:, 1:]

    # Increasing the weight of term k by 1 changes the residual by term k+1 minus term k.
    deltas = np.diff(np.eye(term_count), axis=0)
    normal_matrix = deltas @ gram @ deltas.T
    scale = np.sqrt(np.maximum(np.diag(normal_matrix), np.finfo(float).tiny))
    correction = (
        np.linalg.lstsq(
            normal_matrix / np.outer(scale, scale), -deltas @ gram[-1] / scale, 1e-14
        )[0]
        / scale
    )
    residual = np.eye(term_count)[-1] + correction @ deltas
    squared_norm = abs(residual @ gram @ residual)
    if squared_norm < min_squared_norm / 2:
        return 1 + correction, squared_norm
    return np.ones(_COMBINED_STEPS), min(min_squared_norm, gram[-1, -1])


def _update_estimate(terms: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add the weighted terms to the estimate and compute the remaining residual."""

    def weighted_sum_sql(factors: np.ndarray) -> str:
        return " + ".join(
            f"{float(factor)!r}D * {term}"
            for factor, term in zip(factors, _TERMS, strict=True)
        )

    estimate_weights = np.append(weights, 0)
    residual_weights = -np.diff(estimate_weights, prepend=1)
    return terms.selectExpr(
        "source",
        f"estimate + {weighted_sum_sql(estimate_weights)} AS estimate",
        f"{weighted_sum_sql(residual_weights)} AS residual",
    )
