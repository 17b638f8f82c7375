"""DuckDB SQL equivalents of the jobs in `readings`."""

from meterlens.plans.inputs_sql import (
    CODED_READINGS,
    IS_ACCEPTED_CODED_LINE,
    METER_LINES,
    METER_READINGS,
    SLOT_TIME,
)

DECODE_CODED_READINGS = f"SELECT meter_id, ts, power FROM ({CODED_READINGS})"

DECODE_METER_READINGS = METER_READINGS

METER_FILE_AUDIT = f"""
    SELECT file_path, meter_id, count(*) AS n_rows, count(*) FILTER (NOT accepted) AS n_rejected,
           count(*) FILTER (accepted AND power IS NULL) AS n_missing,
           count(*) FILTER (accepted AND power < 0) AS n_negative,
           min(ts) FILTER (accepted) AS first_ts, max(ts) FILTER (accepted) AS last_ts
    FROM ({METER_LINES}) GROUP BY 1, 2"""

CODED_FILE_AUDIT = f"""
    SELECT file_name, file_name LIKE 'File%.txt' AS is_data_file, count(*) AS n_rows,
           count(*) FILTER (NOT accepted) AS n_rejected,
           count(*) FILTER (accepted AND NOT coalesce(isfinite(power), false)) AS n_missing,
           count(*) FILTER (accepted AND isfinite(power) AND power < 0) AS n_negative,
           count(*) FILTER (accepted) - count(DISTINCT (meter_id, slot_code)) FILTER (accepted) AS n_repeats,
           count(DISTINCT meter_id) FILTER (accepted) AS n_meters,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM (SELECT *, {IS_ACCEPTED_CODED_LINE} AS accepted, CASE WHEN accepted THEN {SLOT_TIME} END AS ts
          FROM coded_readings)
    GROUP BY 1"""

RESAMPLE_HOURLY = f"""
    SELECT meter_id, date_trunc('hour', ts) AS hour_ts, count(power) AS n_readings, avg(power) AS power
    FROM ({METER_READINGS}) GROUP BY 1, 2"""

RESAMPLE_HOURLY_SUM = f"""
    SELECT meter_id, date_trunc('hour', ts) AS hour_ts,
           (4 - count(DISTINCT minute(ts) // 15) FILTER (power IS NOT NULL))::INTEGER AS n_missing,
           CASE WHEN n_missing <= 2 THEN sum(power) END AS power_sum
    FROM ({METER_READINGS}) GROUP BY 1, 2"""

ALIGN_METERS = f"""
    WITH instants AS (SELECT meter_id, ts, avg(power) AS power FROM ({METER_READINGS}) GROUP BY 1, 2)
    SELECT ts, count(power) AS n_reporting,
           (SELECT count(DISTINCT meter_id) FROM instants) - count(power) AS n_absent, sum(power) AS total_power
    FROM instants GROUP BY 1"""

FILL_HOUR_GRID = f"""
    WITH readings AS (SELECT meter_id, date_trunc('hour', ts) AS hour_ts, power FROM ({CODED_READINGS})),
    grid AS (
        SELECT meter_id, unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
        FROM readings GROUP BY 1
    )
    SELECT meter_id, hour_ts, count(power) AS n_readings, avg(power) AS power
    FROM grid LEFT JOIN readings USING (meter_id, hour_ts) GROUP BY 1, 2"""

FILL_COMMON_HOUR_GRID = f"""
    WITH hourly AS ({RESAMPLE_HOURLY}),
    spans AS (SELECT DISTINCT meter_id, min(hour_ts) OVER () AS first_ts, max(hour_ts) OVER () AS last_ts FROM hourly),
    grid AS (SELECT meter_id, unnest(generate_series(first_ts, last_ts, INTERVAL 1 HOUR)) AS hour_ts FROM spans)
    SELECT meter_id, hour_ts, coalesce(n_readings, 0) AS n_readings, power
    FROM grid LEFT JOIN hourly USING (meter_id, hour_ts)"""

VALID_DAY_YIELD = f"""
    WITH days AS (
        SELECT meter_id, hour_ts::DATE,
               CASE WHEN count(power) = 0 THEN 'empty' WHEN count(power) < 24 THEN 'incomplete'
                    WHEN min(power) < 0 THEN 'negative' WHEN count(*) FILTER (power = 0) >= 3 THEN 'zeros'
                    ELSE 'valid' END AS verdict
        FROM ({FILL_HOUR_GRID}) GROUP BY 1, 2
    )
    SELECT meter_id, count(*) AS n_days, count(*) FILTER (verdict = 'empty') AS n_empty,
           count(*) FILTER (verdict = 'incomplete') AS n_incomplete,
           count(*) FILTER (verdict = 'negative') AS n_negative, count(*) FILTER (verdict = 'zeros') AS n_zeros,
           count(*) FILTER (verdict = 'valid') AS n_valid, n_valid / n_days AS valid_share
    FROM days GROUP BY 1"""

EXACT_ACTIVE_METERS = f"""
    WITH readings AS (
        SELECT meter_id, ts::DATE AS profile_day, min(ts::DATE) OVER (PARTITION BY meter_id) AS first_day
        FROM ({CODED_READINGS})
    )
    SELECT profile_day, count(*) AS n_rows, count(DISTINCT meter_id) AS active_meters,
           (sum(count(DISTINCT meter_id) FILTER (profile_day = first_day)) OVER (ORDER BY profile_day))::BIGINT
               AS meters_so_far
    FROM readings GROUP BY 1"""
