"""Queries that apply the corpus operators to a directory of tables: documents, labels, benchmark, embeddings and pages.

Each query takes a SparkSession and the data directory, and returns a result for every row of its input table.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweek.llm.byte_bpe import BytePairCodec, load_ranks
from tallyweek.llm.embedding_dedup import dedup_embeddings
from tallyweek.llm.importance_resampling import ImportanceModel, draw
from tallyweek.llm.jaccard_join import jaccard_components
from tallyweek.llm.line_dedup import dedup_lines
from tallyweek.llm.mixing import plan_mix, cyclic_weights
from tallyweek.llm.quality_rules import evaluate_quality, add_text_statistics
from tallyweek.llm.secret_scan import BASE_RULES, scan_secrets
from tallyweek.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallyweek.llm.url_filter import filter_urls, pattern_rule, site_rule
from tallyweek.llm.warc import read_warc, with_originals, write_warc
from tallyweek.runtime.scratch import materialize, scratch_path

SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])

SITE_RULES = (
    site_rule("block", "net", "/"),
    site_rule("allow", "example.net", "/en/"),
    site_rule("block", "example.com", "/de/"),
    site_rule("allow", "org", "/fr/"),
)

# Block URLs with no prose content: ads, login and checkout pages, executables and comment feeds.
PATTERN_RULES = tuple(
    pattern_rule("block", pattern)
    for pattern in (
        "|ads.",
        "/ads/",
        "/adserver/",
        "/wp-login.php^",
        "/checkout^",
        ".exe|",
        "/comments/*/feed^",
    )
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Flag the third of the documents whose labels are held out from training. Documents with no id have no label."""
    return F.expr("crc32(CAST(doc_id AS string)) % 3 <=> 1")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)


def default_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the byte_bpe_50k.tiktoken codec from ``tokenizer_dir``, or else the TOKENIZER_DIR environment variable."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec(
        spark, load_ranks(os.path.join(resolved_dir, "byte_bpe_50k.tiktoken"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, and return each document with the removed positions."""
    deduped_df = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction. Use the held_out rows to evaluate the model."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"),
        toxicity_model(spark, data_dir),
        threshold=0.7,
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component within its label, at a cosine similarity threshold of 0.93."""
    embeddings_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    return dedup_embeddings(embeddings_df, 0.93, within="label").select(
        "vec_id", "n_links", "component_id", "kept"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    tokenized_df = default_codec(spark, tokenizer_dir).round_trip(
        read_table(spark, data_dir, "documents")
    )
    ids_text = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokenized_df.select(
        "doc_id",
        "n_tokens",
        F.sha2(ids_text, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL filter verdict and the site rule, or else the pattern, that determined it."""
    verdicts_df = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        SITE_RULES + PATTERN_RULES,
    )
    is_site_rule = F.col("rule").isin([rule.name for rule in SITE_RULES])
    rule = F.when(is_site_rule, F.col("rule"))
    pattern = F.when(~is_site_rule, F.col("rule"))
    return verdicts_df.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in 16 KiB segments, read them back and summarize each record."""
    archive_dir = archive_dir or scratch_path(spark)
    write_warc(
        read_table(spark, data_dir, "pages"), archive_dir, segment_bytes=16 << 10
    )
    records_df = read_warc(spark, archive_dir).selectExpr(
        "CAST(headers['page-id'] AS bigint) AS page_id",
        "CAST(length(payload) AS bigint) AS size",
        "sha1(payload) AS digest",
        *("record_id", "record_type", "refers_to_id", "segments", "problem"),
    )
    return with_originals(
        materialize(records_df), ["page_id", "size", "digest"]
    ).selectExpr(
        "page_id",
        "coalesce(original.size, size) AS payload_bytes",
        "coalesce(original.digest, digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "segments",
        "problem",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding counts for the three base rules, a digest of those spans, and all its spans."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    plan_df = plan_mix(docs_df, SOURCE_WEIGHTS, share=1.0, max_repeats=3)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, fixed-rule result and outlier result within its language and source."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", "text"
    )
    return evaluate_quality(
        materialize(add_text_statistics(docs_df).drop("text"))
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance", "peer_group"),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark, and its rank if it is in the 5% sample."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weighted_df = (
        ImportanceModel.fit(docs_df, read_table(spark, data_dir, "benchmark"))
        .weigh(docs_df)
        .drop("text")
    )
    return draw(weighted_df, share=0.05, min_words=20, seed=42).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
