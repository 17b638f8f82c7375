"""Batch processing of the requests that analysts submit through the lookup form."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    first,
    lit,
    posexplode,
    try_element_at,
    when,
    xxhash64,
)

from meterlens.functions.draws import DEFAULT_SEED
from meterlens.functions.numbers import finite_or_null
from meterlens.functions.times import day_from_parts
from meterlens.operators.profiles import (
    filter_complete_days,
    deduplicate_profiles,
    select_profiles,
)
from meterlens.operators.results import WEIGHTED_METRICS, consolidate_metrics
from meterlens.operators.tampering import ATTACKS, Attack, apply_attack
from meterlens.scaling.joins import salted_join
from meterlens.scaling.limits import can_broadcast
from meterlens.schemas import (
    CLASSIFIERS,
    METRIC_NAMES_BY_SUFFIX,
    TREE_METRICS,
    UNCLUSTERED,
)

# Maps each chart option in the form to the attacks it displays.
ATTACKS_BY_PATTERN = {"Normal Usage + All Attacks": ATTACKS} | {
    f"Normal Usage + Attack {number}": [number] for number in ATTACKS
}
# Up to this many request keys are pushed down as a filter that Parquet can check against its statistics.
MAX_PUSHDOWN_KEYS = 100

_SERIES_KEY = ("row_no", "meter_id", "profile_day", "attack")


def parse_show_requests(requests: DataFrame) -> DataFrame:
    """Select the Show requests and parse their `profile_day`, which is null for an invalid date."""
    day = day_from_parts(col("year_text"), col("month_text"), col("day_text"))
    show_requests = requests.filter(col("button") == "Show")
    return show_requests.select(
        "request_id", "meter_id", day.alias("profile_day"), "pattern_name"
    )


def find_profiles(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Enrich each Show request with its `profile_day`, a `status` and that day's latest `row_no` and `power`."""
    show_requests = parse_show_requests(requests)
    keys = (
        show_requests.select("meter_id", col("profile_day").cast("string"))
        .dropna()
        .take(MAX_PUSHDOWN_KEYS + 1)
    )
    if len(keys) <= MAX_PUSHDOWN_KEYS:
        meter_ids, days = (
            {key[name] for key in keys} for name in ("meter_id", "profile_day")
        )
        profiles = profiles.filter(
            col("meter_id").isin(meter_ids) & col("profile_day").isin(days)
        )
    key_hash = xxhash64("meter_id", "profile_day")
    requested_hashes = show_requests.select(key_hash.alias("wanted")).distinct()
    if can_broadcast(requested_hashes):
        # Prefilter with a broadcast semi join to avoid shuffling unrequested profiles.
        profiles = profiles.join(
            broadcast(requested_hashes), key_hash == col("wanted"), "semi"
        )
    status = (
        when(col("profile_day").isNull(), "bad_date")
        .when(col("row_no").isNull(), "not_found")
        .otherwise("found")
    )
    joined = salted_join(
        show_requests,
        deduplicate_profiles(profiles),
        ["meter_id", "profile_day"],
        "left",
    )
    return joined.withColumn("status", status)


def build_request_series(
    requests: DataFrame, profiles: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return hourly rows for each requested complete day, unmodified (attack 0) and under each requested attack."""
    requested_profiles = find_profiles(requests, profiles).withColumn(
        "normal_power", col("power")
    )
    tampered = apply_attack(
        filter_complete_days(requested_profiles),
        explode(_requested_attacks()),
        seed,
        "request_id",
    )
    hourly = tampered.select(
        "*", posexplode(arrays_zip("normal_power", "power")).alias("hour_no", "hour")
    )
    return hourly.select("request_id", "attack", "hour_no", "hour.*")


def build_distinct_series(
    requests: DataFrame, profiles: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one row per requested complete day and attack, with its request count in `n_requests`.

    Requests are aggregated first, so each series is generated only once. The series match `build_day_series`.
    """
    requested_series = filter_complete_days(
        find_profiles(requests, profiles)
    ).withColumn("attack", explode(_requested_attacks()))
    distinct_series = requested_series.groupBy(*_SERIES_KEY).agg(
        count("*").alias("n_requests"), first("power").alias("power")
    )
    return apply_attack(distinct_series, col("attack"), seed).select(
        *distinct_series.columns
    )


def build_day_series(
    profiles: DataFrame,
    meter_id: str,
    day: date,
    attacks: Collection[int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply each attack to the latest profile of one meter and day. Return no rows if it is missing or incomplete."""
    attack_ids = lit(sorted({Attack(number).value for number in attacks})).cast(
        "array<int>"
    )
    latest_profile = deduplicate_profiles(
        select_profiles(profiles, meter_id=meter_id).filter(col("profile_day") == day)
    )
    return apply_attack(
        filter_complete_days(latest_profile), explode(attack_ids), seed
    ).select(*_SERIES_KEY, "power")


def find_metrics(
    requests: DataFrame, unclustered: DataFrame, clustered: DataFrame
) -> DataFrame:
    """Look up the stored accuracy, AUROC and AUPRC for each Run request; null for an unknown meter or classifier."""
    consolidated = consolidate_metrics(clustered, unclustered).select(
        "meter_id", lit(True), *WEIGHTED_METRICS
    )
    stored_metrics = unclustered.select(
        "meter_id", lit(False).alias("is_clustered"), *TREE_METRICS
    ).union(consolidated)
    is_clustered = (~col("clustering").eqNullSafe(UNCLUSTERED)).alias("is_clustered")
    run_requests = requests.filter(col("button") == "Run").select(
        "request_id", "meter_id", is_clustered, "classification"
    )

    def select_classifier_metric(suffix: str) -> Column:
        cases = " ".join(
            f"WHEN '{name}' THEN {model}_{suffix}"
            for name, model in CLASSIFIERS.items()
        )
        return finite_or_null(expr(f"CASE classification {cases} END"))

    return salted_join(
        run_requests, stored_metrics, ["meter_id", "is_clustered"], "left"
    ).select(
        "request_id",
        "meter_id",
        *(
            select_classifier_metric(suffix).alias(metric)
            for suffix, metric in METRIC_NAMES_BY_SUFFIX.items()
        ),
    )


def _requested_attacks() -> Column:
    """Return an array of `Attack.NONE` followed by the attacks for the request's `pattern_name`."""
    attack_map = create_map(
        *(lit(item) for entry in ATTACKS_BY_PATTERN.items() for item in entry)
    )
    return array_prepend(
        coalesce(try_element_at(attack_map, col("pattern_name")), array()),
        Attack.NONE.value,
    )
