"""Jobs that process the requests analysts submit through the lookup form."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trunc

from meterlens.functions.draws import DEFAULT_SEED
from meterlens.operators import requests
from meterlens.operators.tampering import ATTACKS_WITH_NONE
from meterlens.plans.inputs import load_profiles
from meterlens.sources.tables import load_table, read_table


def lookup_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored profile for each Show request and report the lookup status.

    `status` is `found`, `not_found` or `bad_date`. If a meter has multiple profiles for the day, the
    latest is returned.
    """
    lookup_df = requests.find_profiles(*_load_requests_and_profiles(spark, data_dir))
    return lookup_df.select("request_id", "profile_day", "status", "row_no", "power")


def attack_series(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build hourly chart data for each Show request: the original profile and the requested tampered variants.

    Attack 0 is the unmodified profile. Requests for missing or incomplete days produce no rows.
    """
    return requests.build_request_series(
        *_load_requests_and_profiles(spark, data_dir), seed
    )


def attack_chart_data(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build chart data for each distinct requested day: the original profile and all requested tampered variants.

    Returns one row per day and attack, with its request count. Missing or incomplete days produce no rows.
    """
    return requests.build_distinct_series(
        *_load_requests_and_profiles(spark, data_dir), seed
    )


def chart_day(
    spark: SparkSession,
    profiles_path: str,
    meter_id: str,
    day: date,
    attacks: Sequence[int] = ATTACKS_WITH_NONE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build one series per attack for a single meter and day. Attack 0 is the unmodified profile.

    Each series is independent of which other attacks are selected.
    """
    profiles_df = read_table(
        spark, profiles_path, "day_profiles", lambda month: month == day.replace(day=1)
    )
    return requests.build_day_series(profiles_df, meter_id, day, attacks, seed)


def lookup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored accuracy, AUROC and AUPRC for each Run request.

    Requests with clustering enabled use the values from `consolidate_results`. Metrics are null for an
    unknown meter or classifier.
    """
    input_dfs = (
        load_table(spark, data_dir, name)
        for name in ("form_requests", "tree_results", "cluster_results")
    )
    return requests.find_metrics(*input_dfs)


def _load_requests_and_profiles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    requests_df = load_table(spark, data_dir, "form_requests")

    def is_requested_month(month: Column) -> Column:
        """Filter to the requested months. Four-digit years bound the number of months collected to the driver."""
        months_df = (
            requests.parse_show_requests(requests_df)
            .select(trunc("profile_day", "month").cast("string"))
            .dropna()
        )
        return month.isin(
            [month_start for (month_start,) in months_df.distinct().collect()]
        )

    return requests_df, load_profiles(spark, data_dir, is_requested_month)
