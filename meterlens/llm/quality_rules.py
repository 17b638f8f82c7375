"""Quality rules with thresholds calibrated to bound the false rejection rate.

A *setting* assigns each rule one of its thresholds or disables it. The candidate settings are fixed before any
label is seen, so labelled documents can serve as a holdout set. Each setting gets an exact binomial test in each
stratum, with a Bonferroni correction across all tests ("Learn then Test", Angelopoulos et al., 2021). Any setting
that passes can be selected without invalidating the bound. All logic uses native Spark expressions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    flatten,
    floor,
    get,
    length,
    lit,
    log,
    log1p,
    max_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from meterlens.functions.projection import with_projection_barrier
from meterlens.llm.columns import (
    WORD_PATTERN,
    pack_columns,
    group_key,
    let,
    unpack_columns,
    text_or_empty,
    words,
)
from meterlens.llm.staging import broadcast_if_small, scratch_tables, staged
from meterlens.scaling.joins import join_lookup

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Rule name -> (numerator column, denominator column, candidate rejection thresholds from lenient to strict).
RULES = {
    "symbols_per_word": ("n_symbols", "n_words", (1.0, 0.3, 0.2)),
    "duplicate_line_share": ("n_dup_lines", "n_lines", (0.7, 0.5, 0.3)),
    "mean_word_length": ("word_chars", "n_words", (20.0, 14.0, 10.0)),
    "capital_share": ("n_capitals", "word_chars", (0.7, 0.5, 0.3)),
    "stutter_share": ("n_stutters", "n_words", (0.6, 0.4, 0.25)),
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_stutters",
)

# Number of bad documents a setting must reject to offset rejecting one good document.
FALSE_REJECTION_COST = 10

_N_LEVELS = 4
_N_SETTINGS = _N_LEVELS ** len(RULES)
_CORPUS_STRATUM = "corpus"


def evaluate_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    confidence: float = 0.9,
) -> DataFrame:
    """Replace `text` with `COUNT_COLUMNS` and the results `base_failed`, `failed_rules`, `kept` and `guarantee`.

    The fixed base rules reject texts with fewer than ten words (including null and empty texts) and texts with
    over 20% of their words in repeated five-word windows. Among good documents that pass the base rules, the
    calibrated rules reject at most `max_false_rejection` in all strata simultaneously, with the given `confidence`.

    `guarantee` gives the scope of that bound: "stratum", or "corpus" if the stratum has too few labels to test and
    falls back to the setting certified on all labels. If the corpus also has too few, it is null and only the base
    rules apply. Null is treated as its own stratum. All rows are returned, and duplicate rows get identical results.
    """
    metrics = staged(compute_quality_metrics(docs, strata))
    settings = certify_settings(metrics, labels, max_false_rejection, confidence)
    corpus_row = settings.filter(col("stratum") == _CORPUS_STRATUM).first()
    joined = join_lookup(
        metrics, settings.select("stratum", "setting"), ["stratum"], "left"
    )
    setting = coalesce(
        "setting", lit(corpus_row.setting if corpus_row else [0] * len(RULES))
    )
    failed_rules = array_compact(
        array(
            *(
                when(setting[i] >= col("levels")[i], name)
                for i, name in enumerate(RULES)
            )
        )
    )
    return unpack_columns(
        joined,
        *COUNT_COLUMNS,
        "base_failed",
        kept=~col("base_failed") & (size(failed_rules) == 0),
        failed_rules=failed_rules,
        guarantee=when(col("setting").isNotNull(), "stratum").otherwise(
            _CORPUS_STRATUM if corpus_row else None
        ),
    )


def drop_rejected(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    **kwargs: float,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality_rules`, with all their original columns."""
    row_key = xxhash64("doc_id", text_or_empty(), group_key(*strata)).alias("row_key")
    results = evaluate_quality_rules(
        docs.select("doc_id", "text", *strata, row_key), labels, strata, **kwargs
    )
    rejected_keys = broadcast_if_small(results.filter(~col("kept")).select("row_key"))
    return unpack_columns(
        docs.select(pack_columns(docs), row_key).join(rejected_keys, "row_key", "anti")
    )


def compute_quality_metrics(docs: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Compute each row's counts and `levels`, the 1-based index of the first threshold it fails for each rule."""
    text = text_or_empty()
    tokenized = docs.select(
        pack_columns(docs, "text"),
        "doc_id",
        group_key(*strata).alias("stratum"),
        with_projection_barrier(
            words=words(text),
            lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            n_symbols=regexp_count(text, lit("[#*$%&|<>]")),
            n_capitals=regexp_count(text, lit(r"\p{Lu}")),
            content=xxhash64(text),
        ),
    )
    counts = tokenized.select(
        "*",
        with_projection_barrier(
            n_words=size("words"),
            word_chars=length(concat_ws("", "words")),
            n_lines=size("lines"),
            n_dup_lines=size("lines") - size(array_distinct("lines")),
            n_repeat_words=_count_repeated_words(col("words")),
            n_stutters=size(
                F.filter("words", lambda word, i: word == get("words", i + 1))
            ),
        ),
    ).select(
        "row",
        "doc_id",
        "stratum",
        "content",
        *(col(name).cast("bigint") for name in COUNT_COLUMNS),
    )
    is_short = col("n_words") < MIN_WORDS
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    levels = [
        1
        + sum(
            (col(numerator) <= cutoff * col(denominator)).cast("int")
            for cutoff in cutoffs
        )
        for numerator, denominator, cutoffs in RULES.values()
    ]
    return counts.withColumns(
        {"base_failed": is_short | is_repetitive, "levels": array(levels)}
    )


def certify_settings(
    metrics: DataFrame, labels: DataFrame, max_false_rejection: float, confidence: float
) -> DataFrame:
    """Select the best `setting` that passes the binomial test, per `stratum` with enough labels and for the corpus.

    Also returns its `cutoffs` and the counts `n_good`, `n_good_rejected` and `n_bad_rejected`. Labels other
    than 0 and 1 are ignored. Duplicate texts count once, and are treated as good if any copy is labelled good.
    """
    labelled = metrics.filter(~col("base_failed")).join(
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct(),
        "doc_id",
    )
    unique_texts = labelled.groupBy("stratum", "content", "levels").agg(
        (F.max("quality") == 1).alias("is_good")
    )
    label_counts = (
        unique_texts.withColumn(
            "stratum", explode(array("stratum", lit(_CORPUS_STRATUM)))
        )
        .groupBy("stratum", "levels")
        .agg(
            count_if("is_good").alias("n_good"),
            count_if(~col("is_good")).alias("n_bad"),
        )
    )
    with scratch_tables(metrics.sparkSession, "quality_rules") as stage:
        label_counts = stage(label_counts)
        sample_sizes = label_counts.groupBy("stratum").agg(
            F.sum("n_good").alias("n_good")
        )
        alpha = (1 - confidence) / (max(sample_sizes.count(), 1) * _N_SETTINGS)
        limits = sample_sizes.withColumn(
            "allowed", max_allowed_rejections(col("n_good"), max_false_rejection, alpha)
        )

        digits = array(
            *(
                floor(col("number") / _N_LEVELS**i).cast("int") % _N_LEVELS
                for i in range(len(RULES))
            )
        )
        candidates = label_counts.withColumn(
            "number", explode(sequence(lit(0), lit(_N_SETTINGS - 1)))
        )
        is_rejected = array_max(
            zip_with("setting", "levels", lambda level, fail_level: level >= fail_level)
        )
        rejection_counts = (
            candidates.withColumn("setting", digits)
            .groupBy("stratum", "setting")
            .agg(
                *(
                    F.sum(is_rejected.cast("int") * col(n)).alias(f"{n}_rejected")
                    for n in ("n_good", "n_bad")
                )
            )
        )
        passed = rejection_counts.join(stage(limits), "stratum").filter(
            col("n_good_rejected") <= col("allowed")
        )
        # Break ties in utility by preferring the fewest enabled rules, then the strictest setting.
        sort_key = struct(
            col("n_bad_rejected") - FALSE_REJECTION_COST * col("n_good_rejected"),
            -size(array_remove("setting", 0)),
            "setting",
        )
        summary = struct("setting", "n_good", "n_good_rejected", "n_bad_rejected")
        best = (
            passed.groupBy("stratum")
            .agg(max_by(summary, sort_key).alias("best"))
            .select("stratum", "best.*")
        )
        cutoffs = [
            get(lit(list(values)), col("setting")[i] - 1).alias(name)
            for i, (name, (_, _, values)) in enumerate(RULES.items())
        ]
        return staged(best.withColumn("cutoffs", struct(cutoffs)))


def max_allowed_rejections(n_good: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(n_good, rate) <= k) <= alpha, or -1. Sums the exact CDF in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_total = acc.log_term + log1p(exp(acc.log_total - acc.log_term))
        return struct(
            (acc.log_term + log((n_good - k) / (k + 1) * rate / (1 - rate))).alias(
                "log_term"
            ),
            log_total.alias("log_total"),
            when(log_total <= math.log(alpha), k)
            .otherwise(acc.allowed)
            .alias("allowed"),
        )

    initial = struct(
        (n_good * math.log1p(-rate)).alias("log_term"),
        lit(-math.inf).alias("log_total"),
        lit(-1).cast("bigint").alias("allowed"),
    )
    return aggregate(sequence(lit(0), floor(n_good * rate)), initial, add_term)[
        "allowed"
    ]


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by a window that occurs more than once. A hash check skips the sort for most texts."""
    starts = sequence(lit(0), size(text_words) - REPEAT_WINDOW)

    def get_window(start: Column) -> Column:
        return F.slice(text_words, start + 1, REPEAT_WINDOW)

    def count_covered_words(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            return (entry.text == get(sorted_entries, i - 1).text) | (
                entry.text == get(sorted_entries, i + 1).text
            )

        repeated = F.filter(sorted_entries, has_duplicate)
        return size(
            array_distinct(
                flatten(
                    transform(repeated, lambda entry: _window_positions(entry.start))
                )
            )
        )

    hashes = transform(starts, lambda start: xxhash64(get_window(start)))
    entries = transform(
        starts,
        lambda i: struct(concat_ws(" ", get_window(i)).alias("text"), i.alias("start")),
    )
    return (
        when(size(text_words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(text_words) - REPEAT_WINDOW + 1, 0)
        .otherwise(let(sort_array(entries), count_covered_words))
    )


def _window_positions(start: Column) -> Column:
    return sequence(start, start + REPEAT_WINDOW - 1)
