"""DuckDB SQL equivalents of the `exports` jobs."""

from meterlens.plans.inputs_sql import FINITE_POWER

EXPORT_PROFILE_JSON = f"""
    SELECT meter_id, strftime(profile_day, '%Y-%m-%d 00:00:00') AS date_text, {FINITE_POWER} AS power
    FROM day_profiles"""

EXPORT_PROFILE_CSV = f"""
    SELECT row_number() OVER (ORDER BY profile_day, meter_id, row_no) AS line_no,
           row_no, meter_id, profile_day, {FINITE_POWER} AS power
    FROM day_profiles"""

EXPORT_METER_IDS = """
    SELECT meter_id, count(*) OVER () AS n_meters FROM coded_readings WHERE meter_id IS NOT NULL GROUP BY 1"""
