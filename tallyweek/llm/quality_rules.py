"""Document quality filtering: two fixed rules, plus outlier detection within each language and source.

``add_text_statistics`` computes counts over each full text. ``evaluate_quality`` turns them into a feature vector that
is roughly normally distributed for prose, robustly estimates each group's center and covariance
(``robust_covariance``), and rejects vectors whose Mahalanobis distance is too large. No threshold needs tuning per
language or source, and a document can be an outlier through a combination of individually typical values.

``QualityModel`` stores the estimates for later batches that are too small or too noisy to serve as their own baseline.
"""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweek.llm.robust_covariance import (
    RobustCovariance,
    chi_square_quantile,
    shapley_contributions,
    fit_groups,
    squared_distance,
)
from tallyweek.llm.rows import pack_rows, unpack_rows
from tallyweek.llm.text import bind, null_to_empty
from tallyweek.operators.skew import estimate_hot_keys, skew_join
from tallyweek.runtime.files import read_text, write_text
from tallyweek.runtime.scratch import materialize, materialize_counted, release

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_lines",
)

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8

# Document features as (SQL expression, scale). The scale is the difference that counts as normal variation however
# uniform a group is. Features are only computed for documents that pass the fixed rules, so no denominator is 0.
COORDINATES = {
    "length": ("ln(ln(n_words + 1))", 0.2),
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.035),
    "repeated_lines": ("ln((n_lines + 1) / (n_lines - n_dup_lines + 1))", 0.15),
    "repeated_words": ("ln((n_words + 1) / (n_words - n_repeat_words + 1))", 0.15),
    "vocabulary": ("ln(n_distinct_words + 1) / ln(n_words + 1)", 0.04),
}

# Maximum number of group estimates (about 500 bytes each) to broadcast, which avoids shuffling the documents.
BROADCAST_GROUPS = 50_000

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def add_text_statistics(
    docs_df: DataFrame, min_words: int = 20, max_repeat_percent: int = 30
) -> DataFrame:
    """Add the ``STATISTICS`` of each row's full ``text``, plus text_digest and base_failed.

    Words are delimited by ASCII whitespace, and word_chars counts their code points. n_lines counts non-blank lines,
    and n_dup_lines counts those that duplicate an earlier line. n_repeat_words counts the words covered by eight-word
    windows that occur more than once, including the first occurrence. base_failed is true if the text has fewer than
    ``min_words`` words or more than ``max_repeat_percent`` percent repeated words.

    Null, empty and blank texts get zero counts and fail. Rows are processed independently, empty input gives empty
    output, and existing columns with the same names are replaced. Memory use is about 80 bytes per word of a text.
    """

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text_statistics(text.as_py()) for text in texts], pa.list_(pa.int64())
        )

    text = F.make_valid_utf8(null_to_empty("text"))
    counts = F.arrow_udf(compute_batch_statistics, "array<bigint>")(
        text.cast("binary")
    ).alias("counts")
    stat_columns = {name: F.col("counts")[i] for i, name in enumerate(STATISTICS)}
    n_words = stat_columns["n_words"]
    base_failed = (n_words < max(min_words, 1)) | (
        100 * stat_columns["n_repeat_words"] > max_repeat_percent * n_words
    )
    packed_df = pack_rows(docs_df, counts, F.xxhash64("text").alias("text_digest"))
    return unpack_rows(
        packed_df,
        **stat_columns,
        text_digest=F.col("text_digest"),
        base_failed=base_failed,
    )


def evaluate_quality(
    stats_df: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    confidence: float = 0.9999,
    support: float = 0.75,
    min_group_size: int = 50,
) -> DataFrame:
    """Add peer_group, distance, kept and stands_out_by to ``add_text_statistics`` output, ideally materialized first.

    A row is kept if it passed the fixed rules and its Mahalanobis distance is within the ``confidence`` region of a
    normal distribution. The estimate is robust to an outlier fraction of up to 1 - ``support`` per group. Rows that
    failed the fixed rules have a null distance and are excluded from fitting. For outliers, stands_out_by names the
    feature in ``COORDINATES`` that contributes most to the distance (the first on ties); otherwise it is null.

    Peer groups are defined by the ``by`` columns, with null treated as a regular value. Duplicate texts count once and
    get the same result. If a group has fewer than ``min_group_size`` texts, grouping columns are dropped from the right
    until the whole table is used; if that is still too small, the distance is null and the row is kept. Very long texts
    get no special handling, empty input gives empty output, and existing columns with the same names are replaced.
    """
    model = QualityModel.fit(stats_df, by, support, min_group_size)
    evaluated_df = model.judge(stats_df, confidence)
    release(model.estimates)
    return evaluated_df


@dataclass(frozen=True)
class QualityModel:
    """Outlier model. ``estimates`` has one row (group, center, whitening) per peer group over ``by`` or its prefixes."""

    estimates: DataFrame
    by: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        by: Sequence[str] = ("lang", "source"),
        support: float = 0.75,
        min_group_size: int = 50,
    ) -> "QualityModel":
        """Fit each group on all its distinct texts that pass the fixed rules, if it has at least ``min_group_size``."""
        estimator = RobustCovariance(len(COORDINATES), support)
        points_df = stats_df.filter("NOT base_failed").select(
            _peer_groups(by), _feature_vector(), F.col("text_digest").alias("lot")
        )
        points_df = materialize(points_df.distinct())
        estimates_df = fit_groups(
            points_df.selectExpr("explode(groups) AS group", "lot", "point"),
            estimator,
            min_group_size,
        )
        release(points_df)
        return cls(estimates_df, tuple(by))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "QualityModel":
        """Load a saved model. Raise ``ValueError`` if it was fitted with different ``COORDINATES``."""
        settings = json.loads(read_text(spark, f"{folder}/_settings"))
        if settings["coordinates"] != repr(COORDINATES):
            raise ValueError(
                f"the model in {folder} describes documents by other coordinates; fit it again"
            )
        return cls(spark.read.parquet(folder), tuple(settings["by"]))

    def write(self, folder: str) -> None:
        """Save the model to a new folder."""
        self.estimates.write.parquet(folder)
        settings = json.dumps({"by": self.by, "coordinates": repr(COORDINATES)})
        write_text(self.estimates.sparkSession, f"{folder}/_settings", settings)

    def judge(self, stats_df: DataFrame, confidence: float = 0.9999) -> DataFrame:
        """Add the columns described in ``evaluate_quality``, scoring each row independently.

        Each row is scored against its most specific fitted group, so an unseen source falls back to its language. A
        model fitted on an empty or undersized table keeps every row that passes the fixed rules.
        """
        if not 0 < confidence < 1:
            raise ValueError("the confidence must lie between 0 and 1")
        estimates_df, group_count = self._narrowest(
            stats_df.select(_peer_groups(self.by)).distinct()
        )
        packed_df = pack_rows(
            stats_df, _peer_groups(self.by), _feature_vector(), "text_digest"
        )
        if group_count <= BROADCAST_GROUPS:
            joined_df = packed_df.join(F.broadcast(estimates_df), "groups", "left")
        else:
            joined_df = skew_join(
                packed_df, estimates_df, ["groups"], ["text_digest"], "left"
            )
        threshold = chi_square_quantile(confidence, len(COORDINATES))
        top_feature_pos = bind(
            shapley_contributions("point", len(COORDINATES)),
            lambda values: F.array_position(values, F.array_max(values)),
        )
        return unpack_rows(
            joined_df.withColumn(
                "squared", squared_distance("point", len(COORDINATES))
            ),
            peer_group=F.when(F.isnotnull("point"), F.col("group")),
            distance=F.sqrt("squared"),
            kept=F.isnotnull("point")
            & F.coalesce(F.col("squared") <= threshold, F.lit(True)),
            stands_out_by=F.when(
                F.col("squared") > threshold,
                F.lit(list(COORDINATES))[top_feature_pos - 1],
            ),
        )

    def _narrowest(self, group_lists_df: DataFrame) -> tuple[DataFrame, int]:
        """Select the first available estimate for each group list. Return the materialized result and its row count."""
        candidates_df, count = materialize_counted(
            group_lists_df.selectExpr("groups", "posexplode(groups) AS (width, group)")
        )
        matched_df = skew_join(
            candidates_df,
            self.estimates,
            ["group"],
            ["groups"],
            hot=estimate_hot_keys(candidates_df, ["group"], count),
        )
        narrowest_df = matched_df.groupBy("groups").agg(
            F.min_by(F.struct(*self.estimates.columns), "width").alias("estimate")
        )
        result = materialize_counted(narrowest_df.select("groups", "estimate.*"))
        release(candidates_df)
        return result


def text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute the ``STATISTICS`` for a valid UTF-8 byte string."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, b" \t\n\x0b\x0c\r" + _CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(set(words)),
        len(lines),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count words in repeated windows, prefiltering by hash so only possible duplicates are stored and compared."""
    windows = zip(*(islice(words, offset, None) for offset in range(WINDOW_WORDS)))
    hashes = np.fromiter(map(hash, windows), np.int64)
    sorted_hashes = np.sort(hashes)
    if not len(
        duplicate_hashes := sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    ):
        return 0
    candidate_starts = np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist()
    window_counts = Counter(
        tuple(words[i : i + WINDOW_WORDS]) for i in candidate_starts
    )
    repeat_starts = [
        i
        for i in candidate_starts
        if window_counts[tuple(words[i : i + WINDOW_WORDS])] > 1
    ]
    return int(
        np.minimum(np.diff(repeat_starts, append=len(words)), WINDOW_WORDS).sum()
    )


def _peer_groups(by: Sequence[str]) -> Column:
    """Build the array of a row's group keys, from the most specific group to the whole table."""
    group_keys = (
        F.to_json(F.struct(*by[:length]), {"ignoreNullFields": "false"})
        for length in range(len(by), 0, -1)
    )
    return F.array(*group_keys, F.lit("{}")).alias("groups")


def _feature_vector() -> Column:
    features_sql = ", ".join(
        f"{expression} / {scale}D" for expression, scale in COORDINATES.values()
    )
    return F.expr(f"IF(base_failed, NULL, array({features_sql})) AS point")
