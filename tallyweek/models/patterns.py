"""Extract the main temporal patterns in answer activity with a truncated SVD of the user-by-week matrix.

The matrix is tall and skinny. Its week-by-week Gram matrix is aggregated on the executors in one pass. Only
the Gram matrix is collected and decomposed on the driver, as its size depends only on the number of weeks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweek.operators.facts import answers, filter_valid_weeks, filter_by_users
from tallyweek.operators.frames import create_small_df
from tallyweek.runtime.scratch import materialize_with_metric

COMPONENT_COUNT = 5

# Eigenvalues at or below this fraction of the largest are rounding noise and do not count towards the rank.
_EIGENVALUE_TOLERANCE = 1e-12

_USERS_PER_BATCH = 1_000
_LOADING_SCHEMA = "component int, week_id bigint, singular_value double, loading double"


class Factors(NamedTuple):
    loadings: DataFrame
    scores: DataFrame


def answer_patterns(
    established_users: DataFrame,
    posts: DataFrame,
    component_count: int = COMPONENT_COUNT,
) -> Factors:
    """Compute a truncated SVD of the uncentered ln(1 + answers) matrix.

    ``loadings`` has (component, week_id, singular_value, loading) for every week up to the last answer, and
    ``scores`` has (user_id, component, score) for every user with an answer.
    """
    answer_counts = filter_by_users(
        filter_valid_weeks(answers(posts)).groupBy("user_id", "week_id").count(),
        established_users,
    )
    entries = answer_counts.selectExpr("user_id", "week_id", "log1p(count) AS cell")
    entries, active_weeks = materialize_with_metric(entries, F.collect_set("week_id"))
    weeks = np.array(sorted(active_weeks), np.int64)
    loading_rows = _leading_components(
        _gram_matrix(entries, weeks), weeks, component_count
    )
    loadings = create_small_df(posts.sparkSession, loading_rows, _LOADING_SCHEMA)
    grouped_entries = entries.join(F.broadcast(loadings), "week_id").groupBy(
        "user_id", "component"
    )
    return Factors(
        loadings, grouped_entries.agg(F.expr("sum(cell * loading) AS score"))
    )


def _leading_components(
    gram: np.ndarray, weeks: np.ndarray, component_count: int
) -> Iterator[tuple]:
    eigenvalues, eigenvectors = np.linalg.eigh(gram, UPLO="L")
    for component, index in enumerate(
        np.argsort(-eigenvalues)[:component_count], start=1
    ):
        if eigenvalues[index] <= _EIGENVALUE_TOLERANCE * eigenvalues.max():
            return
        loadings = np.zeros(weeks[-1] + 1)
        # Eigenvector signs are arbitrary; make the largest-magnitude loading positive for deterministic output.
        loadings[weeks] = eigenvectors[:, index] * np.sign(
            max(eigenvectors[:, index], key=abs)
        )
        for week, loading in enumerate(loadings):
            yield component, week, eigenvalues[index] ** 0.5, loading


def _gram_matrix(entries: DataFrame, weeks: np.ndarray) -> np.ndarray:
    """Compute the lower triangle of the Gram matrix over ``weeks``, the columns with at least one entry."""
    week_count = len(weeks)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((week_count, week_count))
        for batch in batches:
            for start in range(0, batch.num_rows, _USERS_PER_BATCH):
                sparse_rows = batch["line"].slice(start, _USERS_PER_BATCH)
                week_ids, values = (
                    field.to_numpy() for field in sparse_rows.flatten().flatten()
                )
                block = np.zeros((len(sparse_rows), week_count))
                block[
                    sparse_rows.value_parent_indices().to_numpy(),
                    np.searchsorted(weeks, week_ids),
                ] = values
                partial_gram += block.T @ block
        nonzero_indices = np.flatnonzero(np.tril(partial_gram))
        yield pa.record_batch(
            [nonzero_indices, partial_gram.flat[nonzero_indices]],
            names=["place", "product"],
        )

    user_vectors = entries.groupBy("user_id").agg(
        F.collect_list(F.struct("week_id", "cell")).alias("line")
    )
    partial_sums = user_vectors.select("line").mapInArrow(
        compute_partial_gram, "place bigint, product double"
    )
    flat_indices, sums = partial_sums.groupBy("place").sum("product").toArrow().columns
    gram = np.zeros((week_count, week_count))
    gram.flat[flat_indices.to_numpy()] = sums.to_numpy()
    return gram
