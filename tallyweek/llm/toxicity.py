"""Score toxicity by compression distance, comparing how well two zstandard dictionaries compress each text window.

Toxic documents consist mostly of ordinary words, so dictionaries built from the most frequent words of each class
would be nearly identical. Training therefore fills each dictionary with its class's discriminative words. The
ordinary dictionary also includes harmless words that share a prefix with toxic ones, so that they yield no gain.

A window's gain is the number of bytes the toxic dictionary saves over the ordinary one. Calibration learns the
log odds of a toxic document for each of several gain thresholds, and converts the evidence in a text's most toxic
passage into a probability.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweek.llm.text import normalize_text
from tallyweek.operators.frames import create_small_df
from tallyweek.runtime.scratch import materialize, materialize_with_metric, release

_WINDOW_BYTES = 128
_WINDOW_OVERLAP = 16

# Evidence is a rolling sum over this many windows, so that a long harmless text cannot dilute a toxic passage.
_PASSAGE_WINDOWS = 48

# Gains are clipped to this many bytes, with one threshold per byte.
_MAX_GAIN = 12

# Smoothing pseudo-counts, added to each class in the pooled distribution so that a gain seen once has little weight.
_PRIOR_WINDOWS = 50

# A word is discriminative for a class if it is this many times more frequent there, and the same holds for one of
# its prefixes with statistical significance.
_MIN_RATIO = 5
_STEM_LENGTHS = (4, 24)

# zstandard stores a block raw unless it shrinks enough, which would hide small savings. This padding always compresses.
_PADDING = bytes(32)

_BYTE_PERMUTATION = np.random.RandomState(0).permutation(256).astype(np.uint8)


@dataclass(frozen=True)
class ToxicityModel:
    """The two compression dictionaries, the log odds for each window gain, and the logistic regression weights."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    evidence: tuple[float, ...] = ()
    weights: tuple[float, ...] = ()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 4000,
    sample_characters: int = 32_000_000,
    dictionary_words: int = 4000,
) -> ToxicityModel:
    """Train a model on whole documents (doc_id, text) with binary ``labels`` (doc_id, toxic).

    Each class contributes at most ``sample_documents`` documents and ``sample_characters`` characters, sampled by
    hash, and at most ``dictionary_words`` words to its dictionary. Null labels and values other than 0 or 1 are
    ignored, and conflicting labels resolve to toxic. Without examples of both classes the model scores everything 0.
    """
    sample = _sample_labelled_documents(
        docs, labels, sample_documents, sample_characters
    )
    dictionaries = [
        _build_dictionary(words)
        for words in _select_discriminative_words(sample, dictionary_words)
    ]
    packed_gains = _make_gain_summary_udf(dictionaries, np.ndarray.tobytes, "binary")(
        F.col("plain")
    )
    examples = sorted(sample.select("toxic", packed_gains).collect())
    release(sample)
    targets = np.array([row[0] for row in examples])
    gains = [np.frombuffer(row[1], np.uint8) for row in examples]
    if len(set(targets)) < 2:
        return ToxicityModel(*dictionaries)
    histograms = np.array(
        [np.bincount(doc_gains, minlength=_MAX_GAIN + 1) for doc_gains in gains]
    )
    log_odds = _gain_log_odds(
        histograms[targets == 1].sum(axis=0), histograms[targets == 0].sum(axis=0)
    )
    weights = _fit_logistic_regression(
        np.array([_features(doc_gains, log_odds) for doc_gains in gains]), targets
    )
    return ToxicityModel(
        *dictionaries, tuple(log_odds.tolist()), tuple(weights.tolist())
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if score >= ``threshold``), using all windows of each ``text``.

    Scores depend only on the text, and rows are scored independently without a shuffle. Text that is null or has no
    letter or digit scores 0. Empty input yields empty output, and existing columns with these names are overwritten.
    """

    def score_gains(gains: np.ndarray) -> float:
        if len(gains) == 0 or not model.weights:
            return 0.0
        return float(
            _sigmoid(_features(gains, np.array(model.evidence)) @ model.weights)
        )

    score_udf = _make_gain_summary_udf(
        [model.toxic_dictionary, model.ordinary_dictionary], score_gains, "double"
    )
    scored = docs.withColumn("score", score_udf(normalize_text("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_characters: int
) -> DataFrame:
    """Return a materialized sample (lot, toxic, plain), deduplicated by normalized text within each class."""
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    ordinary, toxic = (
        valid_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
        for label in (0, 1)
    )
    candidates = docs.select("doc_id", "text").join(
        F.broadcast(ordinary.union(toxic)), "doc_id"
    )
    candidates = materialize(
        candidates.select("toxic", normalize_text("text").alias("plain")).withColumn(
            "lot", F.xxhash64("plain")
        )
    )

    selected_keys = []
    for label in (0, 1):
        sizes = (
            candidates.filter(F.col("toxic") == label)
            .select("lot", F.length("plain"))
            .distinct()
        )
        remaining_chars = max_characters
        for text_hash, size in sizes.orderBy("lot").take(max_documents):
            if 0 < size <= remaining_chars:
                selected_keys.append((label, text_hash))
                remaining_chars -= size
    keys_df = F.broadcast(
        create_small_df(docs.sparkSession, selected_keys, "toxic int, lot bigint")
    )
    sample = materialize(candidates.join(keys_df, ["toxic", "lot"]).distinct())
    release(candidates)
    return sample


def _select_discriminative_words(
    sample: DataFrame, max_words: int
) -> tuple[list[str], list[str]]:
    """Select the words for the toxic and ordinary dictionaries, in descending order of support."""
    word_support, (toxic_total, ordinary_total, word_count) = materialize_with_metric(
        _count_word_support(sample),
        F.expr("struct(sum(toxic), sum(ordinary), count(1))"),
    )
    if not toxic_total or not ordinary_total:
        return [], []
    min_len, max_len = _STEM_LENGTHS
    lengths = F.sequence(
        F.lit(min_len),
        F.greatest(F.lit(min_len), F.least(F.length("word") + 1, F.lit(max_len))),
    )
    stems = word_support.withColumn("length", F.explode(lengths)).withColumn(
        "stem", F.expr("left(word || ' ', length)")
    )
    stem_support = stems.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")
    )

    toxic_rate = F.col("toxic") / toxic_total
    ordinary_rate = F.col("ordinary") / ordinary_total
    meets_ratio = F.greatest(toxic_rate, ordinary_rate) >= _MIN_RATIO * F.least(
        toxic_rate, ordinary_rate
    )
    # Correct for multiple testing: out of word_count stems, almost none exceed this likelihood ratio by chance.
    is_significant = _log_likelihood_ratio(
        toxic_total / (toxic_total + ordinary_total)
    ) >= math.log(word_count)
    stem_labels = stem_support.filter(meets_ratio & is_significant).select(
        "stem", (toxic_rate > ordinary_rate).alias("is_toxic")
    )
    word_labels = (
        stems.join(stem_labels, "stem")
        .groupBy("word")
        .agg(F.max_by("is_toxic", "length").alias("is_toxic"))
    )
    labelled_words = materialize(word_support.join(word_labels, "word", "left"))

    def get_top_words(condition: Column, support_col: str) -> list[str]:
        return [
            row.word
            for row in labelled_words.filter(condition)
            .orderBy(F.desc(support_col), "word")
            .take(max_words)
        ]

    toxic_words = get_top_words(
        F.col("is_toxic") & (toxic_rate >= _MIN_RATIO * ordinary_rate), "toxic"
    )
    has_toxic_prefix = F.substring("word", 1, min_len).isin(
        sorted({word[:min_len] for word in toxic_words})
    )
    ordinary_words = get_top_words(
        F.coalesce(~F.col("is_toxic"), has_toxic_prefix) & (ordinary_rate > toxic_rate),
        "ordinary",
    )
    release(word_support, labelled_words)
    return toxic_words, ordinary_words


def _count_word_support(sample: DataFrame) -> DataFrame:
    """Return (word, toxic, ordinary): document counts per class, deduplicated by the word's adjacent words.

    A duplicated passage therefore counts once, so its rare words are not mistaken for discriminative ones.
    """
    tokenized = sample.select("toxic", "lot", F.split("plain", " ").alias("words"))
    occurrences = tokenized.select(
        "*", F.posexplode("words").alias("at", "word")
    ).filter(F.length("word") <= _WINDOW_BYTES)
    context_hash = F.expr("xxhash64(get(words, at - 1), get(words, at + 1))")
    deduplicated = occurrences.groupBy("toxic", "word", context_hash).agg(
        F.min("lot").alias("lot")
    )
    word_docs = deduplicated.select("toxic", "word", "lot").distinct()
    return word_docs.groupBy("word").agg(
        F.expr("count_if(toxic = 1) AS toxic"),
        F.expr("count_if(toxic = 0) AS ordinary"),
    )


def _log_likelihood_ratio(toxic_share: float) -> Column:
    def term(count: Column, share: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (F.expr("toxic + ordinary") * share))
        ).otherwise(0.0)

    return term(F.col("toxic"), toxic_share) + term(F.col("ordinary"), 1 - toxic_share)


def _encode_word_checksums(text: str) -> bytes:
    """Replace each byte of normalized text with a running checksum of its word, with zeros between words.

    This restricts the compressor to matching word prefixes. Common suffixes would otherwise overwhelm the signal.
    """
    text_bytes = np.frombuffer(f" {text} ".encode(), np.uint8)
    checksums = np.cumsum(_BYTE_PERMUTATION[text_bytes], dtype=np.uint8)
    space_indices = np.flatnonzero(text_bytes == ord(" "))
    return (
        checksums
        - np.repeat(
            checksums[space_indices], np.diff(space_indices, append=len(text_bytes))
        )
    ).tobytes()


def _build_dictionary(words: list[str]) -> bytes:
    """Build raw dictionary content. Frequent words go last, where zstandard prefers them; it skips the final bytes."""
    return _encode_word_checksums("  ".join(reversed(words))) + b"\xff" * 16


def _build_compressor(content: bytes) -> Callable[[bytes], bytes]:
    """Build a compressor that searches the dictionary for the longest match, since many of its words share a prefix."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=5,
        search_log=6,
        hash_log=17,
        chain_log=16,
        window_log=18,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _make_gain_summary_udf(
    dictionaries: list[bytes],
    summarize: Callable[[np.ndarray], object],
    return_type: str,
) -> Callable:
    """Create an Arrow UDF that applies ``summarize`` to the window gains of each normalized text."""

    def summarize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress_toxic, compress_ordinary = map(_build_compressor, dictionaries)

        def compute_gains(text: str) -> np.ndarray:
            encoded = _encode_word_checksums(text)
            starts = (
                range(
                    0,
                    max(len(encoded) - _WINDOW_OVERLAP, 1),
                    _WINDOW_BYTES - _WINDOW_OVERLAP,
                )
                if text
                else ()
            )
            windows = (
                encoded[start : start + _WINDOW_BYTES] + _PADDING for start in starts
            )
            gains = np.fromiter(
                (
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ),
                np.int64,
            )
            return gains.clip(0, _MAX_GAIN).astype(np.uint8)

        for texts in batches:
            yield pa.array([summarize(compute_gains(text.as_py())) for text in texts])

    return F.arrow_udf(summarize_batches, return_type)


def _gain_log_odds(toxic: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Return the smoothed log ratio of each gain's frequency in toxic versus ordinary documents' windows."""
    prior = _PRIOR_WINDOWS * (toxic + ordinary + 1) / (toxic + ordinary + 1).sum()
    return np.log((toxic + prior) / (toxic + prior).sum()) - np.log(
        (ordinary + prior) / (ordinary + prior).sum()
    )


def _features(gains: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Build the most toxic passage's features: intercept, total log odds, total positive log odds and length."""
    length = min(len(gains), _PASSAGE_WINDOWS)
    window_log_odds = log_odds[gains]
    start = np.convolve(window_log_odds, np.ones(length), "valid").argmax()
    passage = window_log_odds[start : start + length]
    return np.array(
        [
            1,
            np.arcsinh(passage.sum()),
            np.log1p(passage.clip(0).sum()),
            np.log1p(length),
        ]
    )


def _sigmoid(values):
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit weights that minimize L2-regularized log loss, using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return float(
            (np.logaddexp(0, logits) - labels * logits).sum()
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - l2_penalty * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights + step) < 1e-9:
            return weights
        weights += step
