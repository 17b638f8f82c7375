"""Six synthetic tampering attacks on daily profiles. They provide labels, which real theft data lacks."""

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    count,
    explode,
    lit,
    reverse,
    when,
)

from meterlens.functions.draws import (
    DEFAULT_SEED,
    random_key,
    uniform,
    random_int,
    random_uniform_array,
)
from meterlens.functions.lists import elementwise_product, total
from meterlens.functions.profile import HOURS

# The fraction of actual consumption that a tampered meter reports, and the minimum bypass duration in hours.
FACTOR_RANGE = (0.1, 0.8)
MIN_BYPASS_HOURS = 4


class Attack(IntEnum):
    """Transformations that a tampered meter applies to its actual hourly values.

    1. Scale all hours by a single random factor.
    2. Zero out a contiguous window of hours that ends before the last hour.
    3. Scale each hour by an independent random factor.
    4. Replace each hour with the daily mean, scaled by an independent random factor.
    5. Replace each hour with the daily mean.
    6. Reverse the order of the hours.
    """

    NONE = 0
    SCALE = 1
    ZERO_WINDOW = 2
    HOURLY_SCALE = 3
    SCALED_MEAN = 4
    FLAT_MEAN = 5
    REVERSE = 6


ATTACKS = [attack.value for attack in Attack if attack != Attack.NONE]
# All attacks plus `Attack.NONE`, which leaves the day unmodified.
ATTACKS_WITH_NONE = tuple(attack.value for attack in Attack)


def apply_attack(
    days: DataFrame, attack: Column, seed: int = DEFAULT_SEED, row_key: str = "row_no"
) -> DataFrame:
    """Apply `attack` to the `power` of complete days. Pass a generator such as `explode` for several per day.

    Adds `attack` and its sampled parameters: `factor`, `factors`, or `start_hour` and `n_hours`. The two
    mean-based attacks store the original daily mean in `honest_mean`. Sampling is deterministic given
    the seed, `row_key` and the attack.
    """
    power = col("power")
    start = col("start_hour")
    length = col("n_hours")
    flat_profile = array_repeat("honest_mean", HOURS)
    prefix = F.slice(power, 1, start)
    suffix = F.slice(power, start + length + 1, HOURS)
    reported_power = (
        when(
            _is_attack_in(Attack.SCALE),
            elementwise_product(power, array_repeat("factor", HOURS)),
        )
        .when(
            _is_attack_in(Attack.ZERO_WINDOW),
            concat(prefix, array_repeat(lit(0.0), length), suffix),
        )
        .when(_is_attack_in(Attack.HOURLY_SCALE), elementwise_product(power, "factors"))
        .when(
            _is_attack_in(Attack.SCALED_MEAN),
            elementwise_product(flat_profile, "factors"),
        )
        .when(_is_attack_in(Attack.FLAT_MEAN), flat_profile)
        .when(_is_attack_in(Attack.REVERSE), reverse(power))
        .otherwise(power)
    )
    return _with_attack_parameters(
        days.withColumn("attack", attack), seed, row_key
    ).withColumn("power", reported_power)


def random_attack(seed: int = DEFAULT_SEED) -> Column:
    """Sample one of the six attacks uniformly for each `row_no`."""
    return random_int(random_key(seed, "attack", "row_no"), min(ATTACKS), max(ATTACKS))


def with_tampered_copies(days: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return each day (`true_label` 0) and a copy under a random attack (`true_label` 1) in a single scan.

    Validate before this step, never after it: a bypass produces more zero hours than validation allows.
    """
    augmented = apply_attack(
        days, explode(array(lit(Attack.NONE.value), random_attack(seed))), seed
    )
    return augmented.select(
        *days.columns,
        (~_is_attack_in(Attack.NONE)).cast("int").alias("true_label"),
        "attack"
    )


def compute_unreported_energy(days: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Compute the unreported kWh per meter and attack, assuming the attack is applied to all of the meter's days."""
    tampered = apply_attack(
        days.withColumn("kwh", total("power")), explode(lit(ATTACKS)), seed
    )
    # These two attacks preserve the daily total. Recomputing it would report floating-point error as a loss.
    preserves_total = _is_attack_in(Attack.FLAT_MEAN, Attack.REVERSE)
    tampered = tampered.withColumn(
        "reported", when(preserves_total, col("kwh")).otherwise(total("power"))
    )
    return tampered.groupBy("meter_id", "attack").agg(
        count("*").alias("n_days"),
        F.sum("kwh").alias("true_kwh"),
        F.sum("reported").alias("reported_kwh"),
        (F.sum("kwh") - F.sum("reported")).alias("hidden_kwh"),
    )


def _is_attack_in(*attacks: Attack) -> Column:
    return col("attack").isin([attack.value for attack in attacks])


def _with_attack_parameters(days: DataFrame, seed: int, row_key: str) -> DataFrame:
    """Add the parameter columns for each row's attack. Parameters of other attacks are null."""

    def make_random_key(purpose: str) -> Column:
        return random_key(seed, purpose, row_key, "attack")

    last_hour = HOURS - 1
    factors = random_uniform_array(make_random_key("factors"), HOURS, *FACTOR_RANGE)
    parameters = {
        "factor": when(
            _is_attack_in(Attack.SCALE),
            uniform(make_random_key("factor"), *FACTOR_RANGE),
        ),
        "factors": when(
            _is_attack_in(Attack.HOURLY_SCALE, Attack.SCALED_MEAN), factors
        ),
        "honest_mean": when(
            _is_attack_in(Attack.SCALED_MEAN, Attack.FLAT_MEAN), total("power") / HOURS
        ),
        "n_hours": when(
            _is_attack_in(Attack.ZERO_WINDOW),
            random_int(make_random_key("bypass length"), MIN_BYPASS_HOURS, last_hour),
        ),
    }
    start_hour = random_int(
        make_random_key("bypass start"), 0, last_hour - col("n_hours")
    )
    return days.withColumns(parameters).withColumn("start_hour", start_hour)
