"""Mix data sources to target weights using a low-discrepancy schedule.

The mix is a sequence of *slots*, each holding one fixed-size block of words. Slot numbers are mapped to points
of a golden-ratio sequence, and each slot is assigned to the source whose cumulative share range contains its
point. Any contiguous range of slots therefore closely matches the target proportions, which random sampling
achieves only on average. Each source's documents are shuffled, concatenated and split into blocks, and its
n-th slot receives its n-th block. All transformations use native Spark expressions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from meterlens.llm.columns import pack_columns, group_key, unpack_columns
from meterlens.llm.staging import staged
from meterlens.scaling.joins import is_hashable, join_lookup
from meterlens.scaling.ordering import with_running_totals

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_MAX_STRIDE_CANDIDATES = 128
_POINTS_PER_CELL = 256


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    Each row of `schedule` reads `n_words` words from input row `row_id`, starting at `first_word`, and places
    them in `slot` at `offset`. `epoch` is the index of the pass over the source.
    """

    rows: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return every input row with its source's `source_size` and `target`, its words `taken` and `first_slot`."""
        row_usage = self.schedule.groupBy("row_id").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        rows = join_lookup(
            self.rows, self.sources.select("key", "source_size", "target"), ["key"]
        )
        rows = rows.join(row_usage, "row_id", "left").fillna({"taken": 0})
        return unpack_columns(rows, "source_size", "target", "taken", "first_slot")

    def documents(self) -> DataFrame:
        """Return the input rows in mix order, once for each epoch in which they are sampled.

        Documents are never truncated: the one that crosses its source's target is included if at least half of
        it is scheduled.
        """
        epoch_usage = self.schedule.groupBy("row_id", "epoch").agg(
            F.sum("n_words").alias("taken"),
            F.min("slot").alias("slot"),
            min_by("offset", "slot").alias("offset"),
        )
        sampled_rows = self.rows.join(epoch_usage, "row_id").filter(
            2 * col("taken") >= col("size")
        )
        return unpack_columns(sampled_rows.orderBy("slot", "offset"))


def round_robin_weights(*weights: float) -> Column:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit(list(weights))[position % len(weights)]


def plan_mix(
    docs: DataFrame,
    size: Column,
    weight: Column,
    max_repeats: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix that allocates the total word count of `docs` across the values of its `source` column.

    `size` is a row's word or token count, and `weight` derives a source's weight from the `source` column.
    Targets are capped at `max_repeats` times the source's size, and the excess is redistributed to the other
    sources by weight. Each source meets its target to the nearest word, and none of its documents is repeated
    until all have been sampled.

    Null is treated as a regular source. A null or negative size or weight counts as 0, so that row or source is
    not sampled. Duplicate rows are separate documents. The mix is deterministic for the same rows and `seed`,
    regardless of partitioning.
    """
    size = greatest(size, lit(0)).cast("bigint")
    rows = docs.select(
        pack_columns(docs),
        "source",
        group_key("source").alias("key"),
        size.alias("size"),
    )
    row_hash = xxhash64(
        lit(seed),
        *(col("row")[name] for name, dtype in docs.dtypes if is_hashable(dtype)),
    )
    rows = staged(
        rows.withColumns({"draw": row_hash, "row_id": monotonically_increasing_id()})
    )
    sources = staged(_compute_source_targets(rows, weight, max_repeats, block_words))
    schedule = _pack_blocks(rows, sources, block_words).join(
        _rank_slots(sources), ["key", "block"]
    )
    return MixPlan(
        rows,
        sources,
        schedule.select("slot", "offset", "row_id", "epoch", "first_word", "n_words"),
    )


def golden_stride(n_slots: int) -> int:
    """Return an integer stride near `n_slots` divided by the golden ratio and coprime with `n_slots`.

    A coprime stride visits every point exactly once. Candidates are ranked by the sum of the continued fraction
    terms of stride / n_slots, because smaller terms give more evenly spaced points.
    """

    def continued_fraction_sum(stride: int) -> float:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total if dividend == 1 else math.inf

    ideal_stride = round(n_slots * _INVERSE_GOLDEN_RATIO)
    candidates = range(
        max(ideal_stride - _MAX_STRIDE_CANDIDATES, 1),
        min(ideal_stride + _MAX_STRIDE_CANDIDATES, n_slots),
    )
    return min(
        candidates,
        key=lambda stride: (continued_fraction_sum(stride), abs(stride - ideal_stride)),
        default=1,
    )


def _compute_source_targets(
    rows: DataFrame, weight: Column, max_repeats: int, block_words: int
) -> DataFrame:
    """Compute each source's target and its point range [`low`, `high`). The windows process one row per source.

    Uses water-filling, with sources sorted by the level at which they reach their caps. Assuming that all
    preceding sources are capped gives a lower bound on the common level, and the largest bound is the true level.
    """
    sources = rows.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", weight).withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    cap = max_repeats * col("source_size")
    ordered_window = Window.orderBy(try_divide(cap, "weight").asc_nulls_last(), "key")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        return coalesce(F.sum(value).over(preceding_window), lit(0))

    remaining_words = F.sum("source_size").over(full_window) - sum_preceding(cap)
    remaining_weight = F.sum("weight").over(full_window) - sum_preceding(col("weight"))
    n_blocks = expr(f"(quota + {block_words - 1}) div {block_words}")
    return (
        sources.withColumn(
            "level",
            when(
                col("weight") > 0, try_divide(remaining_words, remaining_weight)
            ).otherwise(0.0),
        )
        .withColumn(
            "target",
            least(cap.cast("double"), col("weight") * F.max("level").over(full_window)),
        )
        .withColumn("quota", F.round("target").cast("bigint"))
        .withColumn("low", sum_preceding(n_blocks))
        .select(
            "key",
            "source",
            "source_size",
            "target",
            "quota",
            "low",
            (col("low") + n_blocks).alias("high"),
        )
    )


def _rank_slots(sources: DataFrame) -> DataFrame:
    """Assign each slot to a source and add `block`, its zero-based rank among that source's slots."""
    n_slots = sources.agg(F.max("high")).first()[0] or 0
    point = (
        col("id").cast("decimal(19)") * golden_stride(n_slots) % max(n_slots, 1)
    ).cast("bigint")
    slots = sources.sparkSession.range(n_slots).select(
        col("id").alias("slot"), point.alias("point")
    )
    # Bin the points to turn the range join into an equi-join.
    bins = expr(
        f"explode(sequence(low div {_POINTS_PER_CELL}, high div {_POINTS_PER_CELL}))"
    )
    source_ranges = sources.filter("low < high").select(
        "key", "low", "high", bins.alias("cell")
    )
    assigned_slots = slots.withColumn(
        "cell", expr(f"point div {_POINTS_PER_CELL}")
    ).join(source_ranges, "cell")
    assigned_slots = assigned_slots.filter("low <= point AND point < high").select(
        "key", "slot", lit(1).alias("slots")
    )
    return with_running_totals(assigned_slots, ["key"], ["slot"], ["slots"]).selectExpr(
        "key", "slot", "slots_so_far - 1 AS block"
    )


def _pack_blocks(rows: DataFrame, sources: DataFrame, block_words: int) -> DataFrame:
    """Return the document spans that fill each source's blocks, reshuffling the documents every epoch."""
    quotas = sources.filter("quota > 0").select("key", "quota", "source_size")
    epoch_rows = join_lookup(
        rows.filter("size > 0").select("key", "row_id", "size", "draw"), quotas, ["key"]
    )
    epoch_rows = epoch_rows.withColumn(
        "epoch", expr("explode(sequence(0, (quota - 1) div source_size))")
    )
    epoch_rows = epoch_rows.withColumn("draw", xxhash64("draw", "epoch")).drop(
        "source_size"
    )
    doc_spans = with_running_totals(
        epoch_rows, ["key"], ["epoch", "draw", "row_id"], ["size"]
    ).withColumns(
        {
            "start": col("size_so_far") - col("size"),
            "stop": least("size_so_far", "quota"),
        }
    )
    blocks = expr(
        f"explode(sequence(start div {block_words}, (stop - 1) div {block_words}))"
    )
    block_start = col("block") * block_words
    span_start = greatest("start", block_start)
    span_stop = least("stop", block_start + block_words)
    return (
        doc_spans.filter("start < stop")
        .withColumn("block", blocks)
        .withColumns(
            {
                "offset": span_start - block_start,
                "first_word": span_start - col("start"),
                "n_words": span_stop - span_start,
            }
        )
    )
