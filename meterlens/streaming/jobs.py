"""Streaming jobs. Each takes a stream and an `output` directory, processes all available data, and returns the result.

Readings can arrive weeks late and must not be dropped, so a watermark could never evict state. Running
means are therefore kept in the output table instead of Spark's state store, and each micro-batch is
upserted idempotently by batch ID. Rerunning a job with the same `output` resumes from its checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, trunc, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from meterlens.functions.numbers import combined_mean
from meterlens.functions.profile import is_complete, round_power
from meterlens.functions.times import truncate_to_date
from meterlens.models import centres, forests, pooled_classifiers
from meterlens.operators import profiles, resampling
from meterlens.operators.quality import is_suspect
from meterlens.operators.resampling import DAY_KEY, HOUR_KEY
from meterlens.scaling.tasks import limit_split_size, ensure_shuffle_partitions
from meterlens.sources.upsert import MergeFunction, UpsertTable, merge_on
from meterlens.storage import cached, materialize


def upsert_hourly_means(readings: DataFrame, output: str) -> DataFrame:
    """Upsert the mean power per meter and hour, updating hours that receive late readings."""
    week = trunc(truncate_to_date(col("hour_ts")), "week")
    merge_fn = merge_on(HOUR_KEY, resampling.revised_hour)
    return _upsert_stream(
        readings, output, resampling.hourly_means, merge_fn, week, key=HOUR_KEY
    )


def upsert_daily_profiles(readings: DataFrame, output: str) -> DataFrame:
    """Upsert one validated profile per meter and day. A late reading can change a day's validation result."""

    def merge_and_validate(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return profiles.with_validity(
            merge_on(DAY_KEY, resampling.revised_day)(existing, updates)
        )

    week = trunc("profile_day", "week")
    return _upsert_stream(
        readings, output, resampling.revisable_profiles, merge_and_validate, week
    ).drop("counts")


def upsert_cluster_counts(days: DataFrame, models: DataFrame, output: str) -> DataFrame:
    """Upsert the count and mean squared distance of valid days per meter, month and saved cluster."""
    key = ("meter_id", "month_start", "cluster_no")

    def count_by_cluster(batch_df: DataFrame) -> DataFrame:
        assigned_df = centres.assign(
            profiles.with_features(profiles.valid_days(batch_df)), models
        )
        grouped = assigned_df.withColumn(
            "month_start", trunc("profile_day", "month")
        ).groupBy(*key)
        return grouped.agg(
            count("*").alias("n_days"), avg("sq_distance").alias("mean_sq_distance")
        )

    def combine_stats(old: Column, new: Column) -> Column:
        mean = combined_mean(
            old.mean_sq_distance, old.n_days, new.mean_sq_distance, new.n_days
        )
        return old.withField("n_days", old.n_days + new.n_days).withField(
            "mean_sq_distance", mean
        )

    return _upsert_stream(
        days, output, count_by_cluster, merge_on(key, combine_stats), col("month_start")
    )


def upsert_latest_profiles(lines: DataFrame, output: str) -> DataFrame:
    """Upsert the latest valid profile line per meter and day. Invalid lines go to `output/quarantine` with a reason."""
    parsed_df = profiles.parse_profile_lines(lines).withColumn(
        "reason", profiles.rejection_reason()
    )
    schema = profiles.deduplicate_profiles(parsed_df).schema
    table = UpsertTable(
        lines.sparkSession, output, schema, trunc("profile_day", "month")
    )
    keep_latest = merge_on(
        DAY_KEY, lambda old, new: when(new.row_no > old.row_no, new).otherwise(old)
    )
    is_valid = col("reason").isNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            rejected_df = batch_df.filter(~is_valid).select(*lines.columns, "reason")
            rejected_df.write.parquet(
                f"{output}/quarantine/batch={batch_id}", "overwrite"
            )
            table.upsert(
                profiles.deduplicate_profiles(batch_df.filter(is_valid)),
                keep_latest,
                batch_id,
            )

    _run_foreach_batch(parsed_df, process_batch, output)
    return table.read()


def append_scores(days: DataFrame, model: PipelineModel, output: str) -> DataFrame:
    """Score every complete day with a fleet-wide model. The file sink's commit log guarantees exactly-once output."""
    scored_df = pooled_classifiers.score(
        model, profiles.with_features(profiles.filter_complete_days(days))
    )
    scores = scored_df.drop("features").withColumn("is_suspect", is_suspect())
    _run_available_now(
        scores.writeStream.format("parquet").option("path", f"{output}/scores"), output
    )
    return days.sparkSession.read.schema(scores.schema).parquet(f"{output}/scores")


def upsert_verdicts(
    readings: DataFrame, detectors: DataFrame, output: str
) -> DataFrame:
    """Upsert an anomaly score and flag per meter and complete day, using the meter's forest in `detectors`.

    Incomplete days are stored unscored. A day is scored by the batch that completes it and rescored by every later
    batch that updates it. Its means and score are stored in one row, so an interruption cannot leave a stale score.
    """
    key = list(DAY_KEY)

    def merge_and_score(existing: DataFrame, updates: DataFrame) -> DataFrame:
        changed_df = materialize(
            merge_on(key, resampling.revised_day)(
                existing.join(updates, key, "semi"), updates
            )
        )
        incomplete_df = changed_df.filter(~is_complete(col("power")))
        passthrough_df = existing.join(updates, key, "anti").unionByName(
            incomplete_df, allowMissingColumns=True
        )
        return passthrough_df.unionByName(
            _with_scores(profiles.filter_complete_days(changed_df), detectors)
        )

    schema = StructType(
        [
            *resampling.revisable_profiles(readings).schema,
            *StructType.fromDDL(forests.SCORE_SCHEMA),
        ]
    )
    days = _upsert_stream(
        readings,
        output,
        resampling.revisable_profiles,
        merge_and_score,
        trunc("profile_day", "week"),
        schema,
    )
    return (
        profiles.filter_complete_days(days)
        .drop("counts")
        .withColumn("is_suspect", is_suspect())
    )


def _with_scores(days: DataFrame, detectors: DataFrame) -> DataFrame:
    rounded_df = days.withColumns(
        {"means": col("power"), "power": round_power(col("power"))}
    )
    matched_detectors = detectors.join(
        days.select("meter_id").distinct(), "meter_id", "semi"
    )
    return forests.score_with_forests(
        profiles.with_features(rounded_df), matched_detectors
    ).withColumnRenamed("means", "power")


def _upsert_stream(
    stream: DataFrame,
    output: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    merge_fn: MergeFunction,
    period: Column,
    schema: StructType | None = None,
    key: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each micro-batch with `aggregate_fn` and upsert the result into the output table with `merge_fn`.

    The table has the columns that `merge_fn` returns. Passing `schema` avoids inferring it from a merge of
    empty DataFrames, and passing `key` saves a shuffle; see `UpsertTable`.
    """
    spark = stream.sparkSession
    if schema is None:
        empty_df = aggregate_fn(spark.createDataFrame([], stream.schema))
        schema = merge_fn(empty_df, empty_df).schema
    table = UpsertTable(spark, output, schema, period, key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Caching would prevent shuffle partition coalescing and spread a small batch over hundreds of files.
        table.upsert(materialize(aggregate_fn(batch_df)), merge_fn, batch_id)

    _run_foreach_batch(stream, process_batch, output)
    return table.read()


def _run_foreach_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None], output: str
) -> None:
    """Run `process_batch` on each micro-batch. Batches grow with the backlog, so scale task count rather than task size."""

    def process_with_scaled_partitions(batch_df: DataFrame, batch_id: int) -> None:
        with ensure_shuffle_partitions(
            batch_df.sparkSession, batch_df.rdd.getNumPartitions()
        ):
            process_batch(batch_df, batch_id)

    with limit_split_size(stream.sparkSession):
        _run_available_now(
            stream.writeStream.foreachBatch(process_with_scaled_partitions), output
        )


def _run_available_now(writer: DataStreamWriter, output: str) -> None:
    writer.option("checkpointLocation", f"{output}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()
