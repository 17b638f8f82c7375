"""Column expressions for text, and helpers for passing input columns through an operator."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    transform,
    trim,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col_name, lit(""))


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "))


def group_key(*col_names: str) -> Column:
    """Serialise columns into a null-safe join key, so that nulls match like any other value."""
    return to_json(struct(*col_names))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so that it is evaluated once, however often `body` references it inside its own lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def pack_columns(df: DataFrame, *exclude: str) -> Column:
    """Pack the input columns into a `row` struct to avoid name collisions with an operator's internal columns."""
    col_names = [name for name in df.columns if name not in exclude]
    return struct(
        *(col("`" + name.replace("`", "``") + "`") for name in col_names)
    ).alias("row")


def unpack_columns(
    df: DataFrame, *result_names: str, **result_exprs: Column
) -> DataFrame:
    """Expand the struct from `pack_columns` and add the result columns, replacing input columns of the same name."""
    result_cols = {name: col(name) for name in result_names} | result_exprs
    input_cols = {}
    for name in df.schema["row"].dataType.names:
        input_cols[name.lower() if name.lower() in result_cols else name] = col("row")[
            name
        ]
    return df.select(
        *(column.alias(name) for name, column in (input_cols | result_cols).items())
    )
