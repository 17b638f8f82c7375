import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

from pyspark.sql.functions import col

from meterlens.llm import quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    prose,
    create_dataframe,
    with_conflicting_columns,
    words,
)
from tests.support import get_physical_plan

DOCS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, quality int"


def plain_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    has_failed = len(tokens) < 10 or 100 * n_repeat > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        has_failed,
    )


def corrupt_with_symbols(text: str) -> str:
    """Insert symbols to deliberately corrupt the text for these tests."""
    return text.replace(" ", "## ")


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "\n", "<é>\t", " "], k=rng.randrange(90)))
        for _ in range(150)
    ]
    text_at_threshold = " ".join(map(str, [*range(45), *range(5)]))
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(40_000, 0),
        "x " * 20_000,
        "x " * 6,
        text_at_threshold,
    ]
    docs = with_conflicting_columns(
        create_dataframe(
            spark, [(n, text, None) for n, text in enumerate(texts)], DOCS
        ),
        "kept",
    )
    rows = sorted(
        quality_rules.evaluate_quality_rules(
            docs, create_dataframe(spark, [], LABELS)
        ).collect()
    )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert [tuple(row[column] for column in columns) for row in rows] == list(
        map(plain_counts, texts)
    )
    assert (
        all(row.kept == (not row.base_failed) and row.guarantee is None for row in rows)
        and rows[-1].kept
    )
    assert_extra_columns_preserved(rows)


def test_allowed_rejections_match_exact_binomial_distribution(spark):
    def compute_exact_bound(n: int) -> int:
        terms = (
            math.comb(n, k) * Fraction(1, 20) ** k * Fraction(19, 20) ** (n - k)
            for k in range(n // 10 + 1)
        )
        return sum(total <= Fraction(1, 1000) for total in accumulate(terms)) - 1

    sizes = [0, 1, 134, 135, 500, 3000]
    bound = quality_rules.max_allowed_rejections(col("n"), 0.05, 0.001)
    assert dict(
        create_dataframe(spark, zip(sizes), "n bigint").select("n", bound).collect()
    ) == {n: compute_exact_bound(n) for n in sizes}


def test_cutoffs_are_calibrated_per_stratum_from_labels(spark):
    cases = (
        [("prose", False, 1)] * 300
        + [("prose", True, 0)] * 4000
        + [("code", True, 1)] * 300
    )
    cases += [("code", True, 0)] * 30 + [(None, True, 0), (None, False, None)]
    texts = [
        corrupt_with_symbols(prose(20, n)) if has_symbols else prose(20, n)
        for n, (_, has_symbols, _) in enumerate(cases)
    ]
    docs = create_dataframe(
        spark,
        [(n, text, case[0]) for n, (text, case) in enumerate(zip(texts, cases))],
        DOCS,
    )
    labels = create_dataframe(
        spark, [(n, case[2]) for n, case in enumerate(cases)] * 2 + [(None, 1)], LABELS
    )
    rows = sorted(quality_rules.evaluate_quality_rules(docs, labels).collect())
    assert {(*case, row.kept, row.guarantee) for case, row in zip(cases, rows)} == {
        ("prose", False, 1, True, "stratum"),
        ("prose", True, 0, False, "stratum"),
        ("code", True, 1, True, "stratum"),
        ("code", True, 0, True, "stratum"),
        # At corpus level, filtering on symbols would be a net gain, but it fails the binomial test.
        (None, True, 0, True, "corpus"),
        (None, False, None, True, "corpus"),
    }


def test_no_cutoffs_are_applied_with_too_few_labels(spark):
    docs = create_dataframe(
        spark,
        [
            (n, corrupt_with_symbols(prose(20, n)) if n % 2 else prose(20, n), "en")
            for n in range(100)
        ],
        DOCS,
    )
    labels = create_dataframe(spark, [(n, 1 - n % 2) for n in range(100)], LABELS)
    assert quality_rules.drop_rejected(docs, labels).count() == 100


def test_quality_metrics_plan_has_no_python_udf_or_shuffle(spark):
    docs = spark.range(3).selectExpr(
        "id AS doc_id", "string(id) AS text", "'en' AS lang"
    )
    assert not any(
        node in get_physical_plan(quality_rules.compute_quality_metrics(docs, ["lang"]))
        for node in ("Python", "Exchange")
    )
