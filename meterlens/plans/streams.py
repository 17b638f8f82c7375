"""Streaming jobs that replay the stored input tables. Each returns its result after the final micro-batch.

Rerunning a job with the same `output` resumes from where it stopped.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlens.functions.draws import DEFAULT_SEED, random_key
from meterlens.functions.profile import round_power
from meterlens.functions.times import truncate_to_date
from meterlens.models import forests, pooled_classifiers
from meterlens.operators import profiles, readings, resampling
from meterlens.plans.inputs import load_labelled_samples, load_models
from meterlens.scaling.groups import Groups
from meterlens.sources.tables import load_table
from meterlens.storage import list_completed_versions, new_scratch_path, write_once
from meterlens.streaming import jobs
from meterlens.streaming.replay import replay_table

FIRST_WATCHED_DAY = date(2009, 10, 30)


def stream_hourly_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert mean power per meter and hour from a stream of coded readings, which may arrive weeks late."""
    output = output or new_scratch_path(spark, "hourly_means")
    lines_stream = replay_table(spark, data_dir, "coded_readings", output)
    return jobs.upsert_hourly_means(readings.decode_coded_lines(lines_stream), output)


def stream_daily_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and validate daily profiles from a stream of per-meter file lines."""
    output = output or new_scratch_path(spark, "daily_profiles")
    lines_stream = replay_table(spark, data_dir, "meter_file_rows", output)
    return jobs.upsert_daily_profiles(readings.decode_meter_lines(lines_stream), output)


def stream_profile_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse streamed profile lines, quarantine invalid ones, and upsert the latest version per meter and day.

    The latest version is the one with the highest row number, regardless of arrival order. An invalid
    line never overwrites a valid one.
    """
    output = output or new_scratch_path(spark, "newest_profiles")
    return jobs.upsert_latest_profiles(
        replay_table(spark, data_dir, "profile_csv_rows", output), output
    )


def stream_cluster_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models_path: str | None = None,
) -> DataFrame:
    """Assign streamed profiles to their meter's saved clusters to track monthly drift in distribution and fit."""
    output = output or new_scratch_path(spark, "cluster_counts")
    profiles_stream = replay_table(spark, data_dir, "day_profiles", output)
    return jobs.upsert_cluster_counts(
        profiles_stream, load_models(spark, data_dir, models_path), output
    )


def stream_score_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score streamed profiles with one saved fleet-wide random forest, which also covers meters with no history.

    The model is trained on the labelled days before the first micro-batch runs. A resumed run loads the
    saved model instead of retraining.
    """
    output = output or new_scratch_path(spark, "streamed_scores")

    def train_and_save(path: str) -> None:
        pooled_classifiers.fit_classifier(
            load_labelled_samples(spark, data_dir), "rfc"
        ).write().overwrite().save(path)

    model = PipelineModel.load(write_once(spark, f"{output}/model", train_and_save))
    return jobs.append_scores(
        replay_table(spark, data_dir, "day_profiles", output), model, output
    )


def stream_readings_to_alarms(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_new_day: date = FIRST_WATCHED_DAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build daily profiles from streamed coded readings, score them with per-meter forests, and upsert predictions.

    The `forests` models are trained on all valid days before `first_new_day`, ahead of the first micro-batch,
    and are reused on resume. Returns one row per complete new day. Meters with no history get null scores.
    """
    output = output or new_scratch_path(spark, "alarms")
    models_dir = f"{output}/forests"
    version = f"-{first_new_day}-{seed}"
    if list_completed_versions(spark, models_dir) not in ([], [version]):
        raise ValueError(
            f"The stream at {output} began with another first day or seed. Use a new output."
        )
    is_new = truncate_to_date(col("ts")) >= first_new_day

    def train_and_save(path: str) -> None:
        history_df = readings.decode_coded_lines(
            load_table(spark, data_dir, "coded_readings")
        ).filter(~is_new)
        forests.fit_forests(
            _group_valid_days_by_meter(history_df, seed), seed
        ).write.parquet(path, "overwrite")

    models_df = spark.read.parquet(
        write_once(spark, models_dir, train_and_save, version)
    )
    lines_stream = replay_table(spark, data_dir, "coded_readings", output)
    return jobs.upsert_verdicts(
        readings.decode_coded_lines(lines_stream).filter(is_new), models_df, output
    )


def _group_valid_days_by_meter(coded_readings: DataFrame, seed: int) -> Groups:
    """Group valid daily profiles by meter. Slot codes span about 1,000 days, so each group fits in a single task."""
    valid_days_df = profiles.valid_days(resampling.daily_profiles(coded_readings))
    row_no = random_key(seed, "day", *resampling.DAY_KEY)
    power = round_power(col("power"))
    return Groups.of_bounded(
        valid_days_df.select(row_no.alias("row_no"), "meter_id", power.alias("power")),
        ["meter_id"],
    )
