"""String parsing and formatting for serialized arrays, CSV fields and meter reading file names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    replace,
    split,
    transform,
    try_url_decode,
    when,
)

from meterlens.functions.numbers import finite_or_null

# File name patterns and year directories that identify the input files containing readings.
CODED_FILE_GLOB = "File*.txt"
METER_FILE_GLOB = "Apt*.csv"
YEARS = (2014, 2015, 2016)

_DECIMAL_PATTERN = r"\A\s*+[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+\s*+\z"


def parse_power(text: Column) -> Column:
    """Parse a string such as `[0.61, nan, 7.5e-05]` into an array. Tokens that are not decimal numbers become null."""
    stripped = replace(replace(text, lit("[")), lit("]"))
    # A cast alone would also accept `inf`, `0x1p3` or `2f`, and is very slow on invalid tokens.
    values = transform(
        split(stripped, ","),
        lambda token: when(token.rlike(_DECIMAL_PATTERN), token.cast("double")),
    )
    return when(text.rlike(r"\A[\[\]\s]*\z"), array()).otherwise(values)


def format_power(power: Column) -> Column:
    """Serialize an array so that its finite values round-trip exactly through `parse_power`."""
    values = transform(power, finite_or_null).cast("array<string>")
    return concat(lit("["), array_join(values, ", ", "nan"), lit("]"))


def quote_csv_field(text: Column) -> Column:
    """Format a string as a CSV field, quoting it if it contains special characters."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r"[^-\w .:]"), quoted).otherwise(coalesce(text, lit("")))


def is_coded_file(name: Column) -> Column:
    return name.like(CODED_FILE_GLOB.replace("*", "%"))


def meter_of_file(path: Column, years: Sequence[int] = YEARS) -> Column:
    """`Apt12` for `2015/Apt12_2015.csv` or `2016/Apt12.csv`; null for a file that holds no readings."""
    prefix, extension = METER_FILE_GLOB.split("*.")
    # Matching the start of the name possessively halves the cost of the lazy match that follows.
    pattern = rf"\A(?:{'|'.join(map(str, years))})/({prefix}[^/_.]*+[^/]*?)(?:_\d{{4}})?\.{extension}\z"
    return nullif(regexp_extract(path, pattern, 1), lit(""))


def percent_decode(text: Column) -> Column:
    """Decode `%XX` escapes. Strings with a malformed escape are returned unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
