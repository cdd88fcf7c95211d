"""Pipeline from raw documents to training tokens: filter, deduplicate lines and documents, mix sources, tokenize.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. ``sf_dir`` is the table
directory containing the labelled examples and the original documents. All stages except the last preserve the
input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweek.llm.jaccard_join import drop_near_duplicates
from tallyweek.llm.line_dedup import dedup_lines
from tallyweek.llm.mixing import mix
from tallyweek.llm.queries import (
    SOURCE_WEIGHTS,
    default_codec,
    read_table,
    toxicity_model,
)
from tallyweek.llm.rows import isolate_columns, restore_columns
from tallyweek.llm.text import WORD_PATTERN
from tallyweek.llm.toxicity import score_toxicity
from tallyweek.runtime.files import exists
from tallyweek.runtime.scratch import materialize, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.7. Null and empty texts are kept, and duplicate rows get the same result."""
    scored_df = score_toxicity(
        isolate_columns(docs, "text"), toxicity_model(spark, sf_dir), threshold=0.7
    )
    return restore_columns(scored_df.filter("predicted = 0"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line from each group of near-duplicates and recompute n_chars for modified documents.

    Documents left with no words are dropped. Null and empty texts are kept, and duplicate rows get the same result.
    """
    deduped_df = dedup_lines(isolate_columns(docs, "doc_id", "text", "n_chars"))
    is_unchanged = F.size("removed_lines") == 0
    updated_df = deduped_df.withColumn(
        "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    )
    return restore_columns(
        updated_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN)), docs
    )


def drop_similar_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group whose five-word shingles have a Jaccard similarity of 0.8 or more.

    Only documents in ``docs`` are compared, using the text from the previous stage. Line deduplication may have
    reduced a copy to its few edited lines, so two documents also match if their original texts in ``sf_dir`` are
    similar. Exact duplicate rows are deduplicated too. Texts with no words are always kept.
    """
    originals_df = (
        read_table(spark, sf_dir, "documents")
        if exists(spark, f"{sf_dir}/documents.parquet")
        else None
    )
    return drop_near_duplicates(docs, width=5, threshold=0.8, originals=originals_df)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times.

    Null is treated as its own source. Texts with no words are dropped, and duplicate rows are sampled individually.
    """
    return restore_columns(
        mix(
            isolate_columns(docs, "doc_id", "text", "source"),
            SOURCE_WEIGHTS,
            share=1.0,
            max_repeats=3,
        ),
        docs,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, source, token_ids, n_tokens and a round-trip check per row. Null text is treated as empty."""
    tokenized_df = default_codec(spark).round_trip(
        docs.select("doc_id", "source", "text")
    )
    is_lossless = "decoded = CAST(coalesce(text, '') AS binary) AS is_lossless"
    return tokenized_df.selectExpr(
        "doc_id", "source", "token_ids", "n_tokens", is_lossless
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_similar_documents),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
