"""Fuzz the text parsers against pure-Python reference implementations, using synthetic corrupted input."""

import random
from collections.abc import Callable
from datetime import datetime

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col

from meterlens.functions.text import meter_of_file, parse_power
from meterlens.functions.times import format_time, parse_time


def generate_corrupted_variants(text: str, alphabet: str) -> set[str]:
    """Return variants of a string with up to three characters inserted, replaced or removed."""
    rng, variants = random.Random(0), {text}
    for _ in range(5000):
        characters = list(text)
        for _ in range(rng.randint(1, 3)):
            start = rng.randint(0, len(characters))
            characters[start : start + rng.randint(0, 1)] = rng.choice(["", *alphabet])
        variants.add("".join(characters))
    return variants


def plain_power(text: str) -> list[float | None]:
    def parse_float(token: str) -> float | None:
        try:
            return float(token)
        except ValueError:
            return None

    stripped = text.replace("[", "").replace("]", "")
    return (
        [parse_float(token) for token in stripped.split(",")]
        if stripped.strip()
        else []
    )


def plain_meter(path: str) -> str | None:
    year_dir, _, name = path.partition("/")
    if (
        year_dir not in ("2014", "2015", "2016")
        or "/" in name
        or not (name.startswith("Apt") and name.endswith(".csv"))
    ):
        return None
    stem = name.removesuffix(".csv")
    meter_id, separator, year = stem.rpartition("_")
    return meter_id if separator and len(year) == 4 and year.isdigit() else stem


def plain_time(text: str) -> str | None:
    try:
        return (
            text if str(datetime.strptime(text, "%Y-%m-%d %H:%M:%S")) == text else None
        )
    except ValueError:
        return None


@pytest.mark.parametrize(
    ("parse", "plain", "text", "alphabet"),
    [
        pytest.param(
            parse_power, plain_power, "[1.5, -2e-3, 40]", "[],. \t+-eEdfx09", id="lists"
        ),
        pytest.param(
            meter_of_file,
            plain_meter,
            "2015/Apt12_2015.csv",
            "/_. \nAac467ü",
            id="file names",
        ),
        pytest.param(
            lambda text: format_time(parse_time(text)),
            plain_time,
            "2016-02-29 23:59:59",
            "-: T.Z0123469",
            id="times",
        ),
    ],
)
def test_parser_matches_reference_on_corrupted_text(
    spark,
    parse: Callable[[Column], Column],
    plain: Callable[[str], object],
    text,
    alphabet,
):
    variants = generate_corrupted_variants(text, alphabet)
    variants_df = spark.createDataFrame(
        [(variant,) for variant in variants], "text string"
    )
    parsed = dict(variants_df.select("text", parse(col("text"))).collect())
    assert {
        variant: parsed[variant]
        for variant in variants
        if parsed[variant] != plain(variant)
    } == {}
