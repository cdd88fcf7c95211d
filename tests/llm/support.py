"""Synthetic text generators and reference implementations of logic shared by several operators."""

import random
import re
import string
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweek.operators.frames import create_small_df
from tests.support import collect_rows

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "node",
    "bucket",
    "group_id",
    "count",
    "text_hash",
    "rest",
    "position",
    "slice",
    "address",
    "a.b",
)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(
    result_df: DataFrame, *extra_columns: str
) -> None:
    """Assert that the conflicting columns are unchanged and that no column name is duplicated."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    rows = collect_rows(
        result_df.select(
            *(f"`{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns))
        )
    )
    assert rows and {value for row in rows for value in row} == {"mine"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def generate_random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return [
        "".join(rng.choices(string.ascii_lowercase + "äé", k=rng.randint(4, 9)))
        for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = generate_random_words(rng, 1)[0]
    return edited_words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, width: int) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        smaller, larger = sorted((components[left], components[right]), key=len)
        if smaller is not larger:
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return components
