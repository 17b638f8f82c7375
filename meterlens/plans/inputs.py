"""Loaders for the input table views shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from meterlens.models.experiments import valid_days_by_meter
from meterlens.operators.profiles import valid_days, with_features
from meterlens.operators.samples import labelled_samples
from meterlens.scaling.groups import Groups
from meterlens.sources.tables import MonthFilter, find_table, load_table, read_table


def load_profiles(
    spark: SparkSession, data_dir: str, months: MonthFilter | None = None
) -> DataFrame:
    return load_table(spark, data_dir, "day_profiles", months)


def load_models(
    spark: SparkSession, data_dir: str, models_path: str | None = None
) -> DataFrame:
    return read_table(
        spark,
        models_path or find_table(spark, data_dir, "saved_models"),
        "saved_models",
    )


def load_valid_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_days(load_profiles(spark, data_dir))


def load_valid_days_by_meter(spark: SparkSession, data_dir: str) -> Groups:
    return valid_days_by_meter(load_profiles(spark, data_dir))


def load_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_features(load_valid_days(spark, data_dir))


def load_day_features_by_meter(spark: SparkSession, data_dir: str) -> Groups:
    return load_valid_days_by_meter(spark, data_dir).transform(with_features)


def load_labelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_samples(load_table(spark, data_dir, "labelled_days"))


def load_labelled_samples_by_meter(spark: SparkSession, data_dir: str) -> Groups:
    return Groups.of(
        load_table(spark, data_dir, "labelled_days"), ["meter_id"]
    ).transform(labelled_samples)
