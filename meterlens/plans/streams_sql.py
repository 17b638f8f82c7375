"""DuckDB SQL for the final results of `streams`."""

from meterlens.plans.inputs_sql import (
    ASSIGNED_DAYS,
    CODED_READINGS,
    HOURLY_LIST,
    IS_COMPLETE,
    IS_VALID,
    METER_READINGS,
    PARSED_LINES,
)

STREAM_HOURLY_MEANS = f"""
    SELECT meter_id, date_trunc('hour', ts) AS hour_ts, count(power) AS n_readings, avg(power) AS power
    FROM ({CODED_READINGS}) GROUP BY 1, 2"""

STREAM_DAILY_PROFILES = f"""
    SELECT *, {IS_VALID} AS is_valid
    FROM (SELECT meter_id, ts::DATE AS profile_day, {HOURLY_LIST} AS power FROM ({METER_READINGS}) GROUP BY 1, 2)"""

STREAM_PROFILE_UPSERT = f"""
    SELECT meter_id, profile_day, row_no, power
    FROM ({PARSED_LINES}) WHERE meter_id != '' AND profile_day IS NOT NULL AND {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY meter_id, profile_day ORDER BY row_no DESC) = 1"""

STREAM_CLUSTER_COUNTS = f"""
    SELECT meter_id, date_trunc('month', profile_day)::DATE AS month_start, cluster_no,
           count(*) AS n_days, avg(sq_distance) AS mean_sq_distance
    FROM ({ASSIGNED_DAYS}) GROUP BY 1, 2, 3"""

# The result of `stream_readings_to_alarms` without the prediction columns.
WATCHED_DAYS = f"""
    WITH days AS (
        SELECT meter_id, ts::DATE AS profile_day, {HOURLY_LIST} AS power FROM ({CODED_READINGS}) GROUP BY 1, 2
    )
    SELECT *, count(*) FILTER (profile_day < DATE '2009-10-30' AND {IS_VALID}) OVER (PARTITION BY meter_id) AS n_history
    FROM days WHERE {IS_COMPLETE} QUALIFY profile_day >= DATE '2009-10-30'"""
