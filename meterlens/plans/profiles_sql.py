"""DuckDB SQL equivalents of the jobs in `profiles`."""

from meterlens.plans.inputs_sql import IS_VALID, PARSED_LINES, STATISTICS, VALID_DAYS

VALIDATE_PROFILES = f"""
    SELECT row_no, meter_id, profile_day, coalesce(len(power), 0)::INTEGER AS n_values,
           coalesce(len([x FOR x IN power IF NOT coalesce(isfinite(x), false)]), 0)::INTEGER AS n_missing,
           coalesce(len([x FOR x IN power IF isfinite(x) AND x < 0]), 0)::INTEGER AS n_negative,
           coalesce(len([x FOR x IN power IF x = 0]), 0)::INTEGER AS n_zeros, {IS_VALID} AS is_valid
    FROM day_profiles"""

PROFILE_STATS = f"""
    SELECT row_no, meter_id, profile_day, {STATISTICS}
    FROM (SELECT * REPLACE ([x FOR x IN power IF isfinite(x)] AS power) FROM day_profiles)"""

FILTER_PROFILES = f"FROM ({VALID_DAYS}) WHERE profile_day > DATE '2016-01-01' AND profile_day < DATE '2016-07-01'"

EXPAND_HOURS = f"""
    SELECT row_no, meter_id, profile_day, {", ".join(f"power[{hour + 1}] AS h{hour}" for hour in range(24))}
    FROM day_profiles"""

DAYS_PER_METER = f"""
    SELECT meter_id, count(*) AS n_rows, count(DISTINCT profile_day) AS n_days, count(*) FILTER (is_valid) AS n_valid,
           min(profile_day) AS first_day, max(profile_day) AS last_day
    FROM (SELECT *, {IS_VALID} AS is_valid FROM day_profiles) GROUP BY 1"""

LATEST_PROFILES = """
    SELECT (row_number() OVER (ORDER BY profile_day DESC, meter_id, row_no))::INTEGER AS rank_no,
           row_no, meter_id, profile_day, power
    FROM day_profiles QUALIFY rank_no <= 20"""

EARLIEST_PROFILES = """
    SELECT (row_number() OVER (ORDER BY profile_day, meter_id, row_no))::INTEGER AS rank_no,
           row_no, meter_id, profile_day, power
    FROM day_profiles QUALIFY rank_no <= 20"""

UNPIVOT_WIDE_PROFILES = """
    SELECT building_id, profile_day, flat, power
    FROM wide_profiles UNPIVOT INCLUDE NULLS (power FOR flat IN (apt1, apt2, apt3, apt4, apt5, apt6))"""

STACK_PROFILE_SOURCES = f"""
    SELECT 'labelled_days' AS source_table, sample_id AS source_id, meter_id, profile_day, power, is_normal
    FROM labelled_days
    UNION ALL SELECT 'day_profiles', row_no, meter_id, profile_day, power, NULL FROM day_profiles
    UNION ALL SELECT 'profile_csv_rows', *, NULL FROM ({PARSED_LINES})"""

STORE_TIME_SPLIT = f"""
    SELECT *, CASE WHEN profile_day < DATE '2016-07-01' THEN 'train' ELSE 'test' END AS split_name
    FROM ({VALID_DAYS})"""
