"""Small synthetic corpora and pure Python reference implementations."""

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from meterlens.sources.tables import table_path

# Null, empty and blank texts, and texts with special characters that must not be treated as word separators.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a b c\x1cd\x85e",
    "É é \U0001f9ff \x00 ▁x <s>",
]
# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "node",
    "size",
    "group",
    "label",
    "spans",
    "stratum",
    "layout",
    "digest",
    "slot",
    "a.b",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(n_words: int, seed: int) -> str:
    """Generate synthetic text from random syllables and English stop words, with a few sentences per line."""
    rng, parts = random.Random(seed), []
    for _ in range(n_words):
        random_word = "".join(
            rng.choices(
                "ba ke li mo nu ra se ti vo zu ga he pi do".split(), k=rng.randint(2, 4)
            )
        )
        parts.append(
            rng.choice(["the", "of", "and", "is"])
            if rng.random() < 0.25
            else random_word
        )
        parts.append(rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 2])[0])
    return "".join(parts).strip()


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, tokens = random.Random(seed), words(text)
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def create_dataframe(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    unhashable_col = create_map(lit("k"), lit(1)).alias("tags")
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
        unhashable_col,
    )


def assert_extra_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS
    )


def brute_force_duplicate_classes(
    docs: Sequence[tuple], feature_fn: Callable[[str | None], set], threshold_pct: int
) -> dict[int, int]:
    feature_sets = [
        (doc_id, feature_fn(text)) for doc_id, text in docs if doc_id is not None
    ]
    classes = {doc_id: doc_id for doc_id, _ in feature_sets}
    for (left_id, a), (right_id, b) in combinations(feature_sets, 2):
        if (
            classes[left_id] != classes[right_id]
            and a
            and 100 * len(a & b) >= threshold_pct * len(a | b)
        ):
            min_label, max_label = sorted((classes[left_id], classes[right_id]))
            classes = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in classes.items()
            }
    return classes


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        return connection.sql(statement).to_arrow_table()
