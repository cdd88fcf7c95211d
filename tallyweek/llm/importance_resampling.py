"""Importance resampling of documents toward a target corpus (DSIR; Xie, Santurkar, Ma and Liang, 2023).

Both corpora are modeled as bags of hashed word n-grams. A document's weight is its log-likelihood ratio between the
target and source models. Adding Gumbel noise and taking the top-k scores samples documents without replacement in
proportion to the likelihood ratio. Weights are fixed-point integers (thousandths), so sums are order-independent.

Texts are processed as raw bytes. A single table lookup lowercases them and replaces separators with spaces. Each
n-gram's checksum is computed incrementally by extending its prefix's checksum with a space and the next word.
"""

import json
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from fractions import Fraction
from itertools import chain, islice
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweek.llm.rows import pack_rows, unpack_rows
from tallyweek.llm.text import null_to_empty
from tallyweek.operators.frames import union_by_name
from tallyweek.operators.ordering import with_global_index
from tallyweek.runtime.files import read_text, write_text
from tallyweek.runtime.scratch import materialize_with_metric

# Lowercase ASCII letters, preserve digits and multibyte characters, and map all other bytes to a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_FIXED_POINT_SCALE = 1000
_QUANTILE_ACCURACY = 1000


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps space-joined n-grams of 1 to ``longest`` words into ``buckets`` buckets by CRC-32."""

    longest: int = 3
    buckets: int = 10_000

    def __post_init__(self):
        if min(self.longest, self.buckets) < 1:
            raise ValueError(
                "there must be at least one word in an n-gram, and one bucket"
            )

    @staticmethod
    def words(text: bytes) -> list[bytes]:
        return text.translate(_BYTE_NORMALIZATION_TABLE).split()

    def of(self, words: list[bytes]) -> Iterator[int]:
        """Return the bucket index of each n-gram, including duplicates."""
        return map(self.buckets.__rmod__, chain.from_iterable(self._checksums(words)))

    def count(self, docs: DataFrame) -> Counter:
        """Count n-grams by bucket over all texts. A task emits at most one row per bucket, regardless of input size."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = Counter()
            for text in chain.from_iterable(batch[0] for batch in batches):
                counts.update(self.of(self.words(text.as_py())))
            columns = (
                pa.array(list(column), pa.int64())
                for column in (counts, counts.values())
            )
            yield pa.record_batch(list(columns), ["bucket", "count"])

        partial_counts = docs.select(_text_bytes()).mapInArrow(
            count_partition, "bucket bigint, count bigint"
        )
        return Counter(dict(partial_counts.groupBy("bucket").sum("count").collect()))

    def _checksums(self, words: list[bytes]) -> Iterator[list[int]]:
        checksums = list(map(crc32, words))
        space_prefixed = [b" " + word for word in words]
        yield checksums
        for offset in range(1, self.longest):
            yield (
                checksums := list(
                    map(crc32, islice(space_prefixed, offset, None), checksums)
                )
            )


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target probability to source corpus probability, in thousandths."""

    features: HashedNgrams
    gains: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        target: DataFrame,
        features: HashedNgrams = HashedNgrams(),
    ) -> "ImportanceModel":
        """Fit on every ``text`` in both DataFrames. Uses add-one smoothing, so either may be empty."""
        corpus_counts = features.count(corpus)
        target_counts = features.count(target)
        corpus_total, target_total = (
            float(counts.total() + features.buckets)
            for counts in (corpus_counts, target_counts)
        )
        ratios = (
            (target_counts[i] + 1)
            * corpus_total
            / ((corpus_counts[i] + 1) * target_total)
            for i in range(features.buckets)
        )
        return cls(
            features,
            tuple(math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios),
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "ImportanceModel":
        payload = json.loads(read_text(spark, path))
        return cls(HashedNgrams(**payload["features"]), tuple(payload["gains"]))

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file, so later batches are weighted consistently without refitting."""
        write_text(spark, path, json.dumps(asdict(self)))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add n_words, n_features and weight, the sum of the log ratios of all n-grams in ``text``.

        Words are runs of ASCII letters, ASCII digits and non-ASCII characters. All three columns are 0 if the text is
        null or has no words. Empty input produces empty output. Existing columns with these names are overwritten.
        """

        def compute_text_stats(text: bytes) -> tuple[int, int, int]:
            words = self.features.words(text)
            feature_count = sum(
                max(len(words) - offset, 0) for offset in range(self.features.longest)
            )
            return (
                len(words),
                feature_count,
                sum(map(self.gains.__getitem__, self.features.of(words))),
            )

        def compute_batch_stats(texts: pa.Array) -> pa.Array:
            return pa.array(
                [compute_text_stats(text.as_py()) for text in texts],
                pa.list_(pa.int64()),
            )

        packed = pack_rows(
            docs,
            F.arrow_udf(compute_batch_stats, "array<bigint>")(_text_bytes()).alias(
                "figures"
            ),
        )
        word_count, feature_count, weight = (F.col("figures")[i] for i in range(3))
        return unpack_rows(
            packed, n_words=word_count, n_features=feature_count, weight=weight
        )


def draw(
    weighted_docs: DataFrame, share: float = 0.05, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Add score and rank to the output of ``ImportanceModel.weigh``. Rank is 1-based, and null for unsampled rows.

    Samples the top-scoring fraction ``share`` of rows with at least ``min_words`` words, rounded down. Ties are broken
    by ascending doc_id, nulls last. The noise depends only on ``seed`` and doc_id, with null treated as an empty
    string. Duplicate rows therefore get equal scores and consecutive ranks, and may straddle the cutoff. Empty input
    produces empty output. Existing score and rank columns are overwritten.

    Only rows near or above the cutoff are sorted; the rest are never shuffled.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share must be from 0 to 1")
    score = (F.col("weight") + _gumbel_noise(seed)).alias("score")
    packed = pack_rows(
        weighted_docs,
        score,
        F.when(F.col("n_words") >= min_words, -score).alias("shortfall"),
    )
    quantile = min(share + 2 / _QUANTILE_ACCURACY, 1.0)
    metrics = F.struct(
        F.count("shortfall"),
        F.percentile_approx("shortfall", quantile, _QUANTILE_ACCURACY),
    )
    packed, (eligible_count, cutoff) = materialize_with_metric(packed, metrics)
    sample_size = math.floor(eligible_count * Fraction(str(share)))

    is_candidate = F.coalesce(F.col("shortfall") <= cutoff, F.lit(False))
    if packed.filter(is_candidate).count() < sample_size:
        is_candidate = F.isnotnull("shortfall")
    tiebreakers = {
        "lacks_id": F.isnull("row.doc_id"),
        "id": F.col("row.doc_id"),
        "copy": F.monotonically_increasing_id(),
    }
    ranked = with_global_index(
        packed.filter(is_candidate).withColumns(tiebreakers),
        ["shortfall", *tiebreakers],
        "position",
    )
    rank = F.when(F.col("position") < sample_size, F.col("position") + 1)
    return unpack_rows(
        union_by_name(ranked, packed.filter(~is_candidate)),
        score=F.col("score"),
        rank=rank,
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.05,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Fit an importance model against ``target`` and return the full rows (doc_id, text, ...) sampled by ``draw``."""
    return draw(
        ImportanceModel.fit(docs, target).weigh(docs), share, min_words, seed
    ).filter("rank IS NOT NULL")


def _text_bytes() -> Column:
    return null_to_empty("text").cast("binary").alias("text")


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), null_to_empty(F.col("doc_id").cast("string"))), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_FIXED_POINT_SCALE * F.ln(-F.ln(uniform)))
