"""DuckDB SQL equivalents of the `ingest` jobs."""

from meterlens.plans.inputs_sql import (
    CODED_READINGS,
    HOURLY_LIST,
    IS_VALID,
    METER_READINGS,
    PARSED_LINES,
    STATISTICS,
)

_PROFILES_OVER_SPANS = f"""
    SELECT calendar.meter_id, profile_day, {HOURLY_LIST} AS power
    FROM (
        SELECT meter_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS profile_day FROM spans
    ) AS calendar
    LEFT JOIN readings ON readings.meter_id = calendar.meter_id AND ts::DATE = profile_day
    GROUP BY 1, 2"""

CODED_FILES_TO_PROFILES = f"""
    WITH readings AS (FROM ({CODED_READINGS}) WHERE file_name LIKE 'File%.txt'),
    spans AS (SELECT meter_id, min(ts)::DATE AS first_day, max(ts)::DATE AS last_day FROM readings GROUP BY 1)
    {_PROFILES_OVER_SPANS}"""

METER_FILES_TO_PROFILES = f"""
    WITH readings AS ({METER_READINGS}),
    spans AS (
        SELECT DISTINCT meter_id, min(ts::DATE) OVER () AS first_day, max(ts::DATE) OVER () AS last_day FROM readings
    )
    {_PROFILES_OVER_SPANS}"""

PREPARE_PROFILES = f"""
    SELECT *, {STATISTICS}, true AS is_valid, true AS is_normal, meter_id || '-' || row_no AS uid
    FROM ({PARSED_LINES})
    WHERE meter_id != '' AND profile_day IS NOT NULL AND {IS_VALID}"""

MERGE_LATE_DELIVERIES = f"""
    SELECT meter_id, ts::DATE AS profile_day, {HOURLY_LIST} AS power, count(power) AS n_readings,
           min(delivery_no) AS first_delivery, max(delivery_no) AS last_delivery
    FROM ({CODED_READINGS}) GROUP BY 1, 2"""
