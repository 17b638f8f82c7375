"""Shared DuckDB SQL fragments used by the `*_sql` counterparts of the job modules."""

from meterlens.schemas import TREE_METRICS

IS_ACCEPTED_CODED_LINE = (
    "coalesce(meter_id IS NOT NULL AND slot_code BETWEEN 100 AND 99999, false)"
)
SLOT_TIME = "TIMESTAMP '2009-01-01' + to_days(slot_code // 100 - 1) + to_minutes(slot_code % 100 * 30)"

CODED_READINGS = f"""
    SELECT meter_id, {SLOT_TIME} AS ts, CASE WHEN isfinite(power) THEN power END AS power, file_name, delivery_no
    FROM coded_readings WHERE {IS_ACCEPTED_CODED_LINE}"""

METER_LINES = r"""
    SELECT file_path,
           CASE WHEN regexp_full_match(file_path, '201[456]/Apt[^/]*\.csv')
                THEN regexp_replace(file_path[6:-5], '_\d{4}$', '') END AS meter_id,
           try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS lenient_ts,
           CASE WHEN strftime(lenient_ts, '%Y-%m-%d %H:%M:%S') = time_text AND year(lenient_ts) > 0
                THEN lenient_ts END AS ts,
           CASE WHEN isfinite(power) THEN power END AS power,
           meter_id IS NOT NULL AND ts IS NOT NULL AS accepted
    FROM meter_file_rows"""

METER_READINGS = f"SELECT meter_id, ts, power FROM ({METER_LINES}) WHERE accepted"

PARSED_LINES = r"""
    SELECT row_no, meter_id,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d( 00:00:00)?') AND date_text[:4] != '0000'
                THEN try_cast(date_text[:10] AS DATE) END AS profile_day,
           CASE WHEN trim(translate(power_text, '[]', '')) = '' THEN []::DOUBLE[] ELSE [
               CASE WHEN regexp_full_match(trim(piece), '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
                    THEN try_cast(trim(piece) AS DOUBLE) END
               FOR piece IN string_split(translate(power_text, '[]', ''), ',')
           ] END AS power
    FROM profile_csv_rows"""

FINITE_POWER = "[CASE WHEN isfinite(x) THEN x END FOR x IN power]"
IS_COMPLETE = (
    "coalesce(len(power) = 24 AND len([x FOR x IN power IF isfinite(x)]) = 24, false)"
)
IS_VALID = f"coalesce({IS_COMPLETE} AND list_min(power) >= 0 AND len([x FOR x IN power IF x = 0]) <= 2, false)"
STATISTICS = """
    list_avg(power) AS mean_power, list_stddev_pop(power) AS std_power,
    list_min(power) AS min_power, list_max(power) AS max_power"""
FEATURES = "power || [list_avg(power), list_stddev_pop(power), list_min(power), list_max(power)]"

VALID_DAYS = (
    f"SELECT row_no, meter_id, profile_day, power FROM day_profiles WHERE {IS_VALID}"
)
DAY_FEATURES = (
    f"SELECT row_no, meter_id, profile_day, {FEATURES} AS features FROM ({VALID_DAYS})"
)

SAVED_CENTROIDS = """
    SELECT meter_id, (generate_subscripts(centres, 1) - 1)::INTEGER AS cluster_no, unnest(centres) AS centre
    FROM saved_models
    WHERE len(centres) = len([c FOR c IN centres IF len(c) = 28 AND len([x FOR x IN c IF isfinite(x)]) = 28])"""

ASSIGNED_DAYS = f"""
    SELECT days.*, cluster_no, list_sum([(features[i] - centre[i]) ** 2 FOR i IN range(1, 29)]) AS sq_distance
    FROM ({DAY_FEATURES}) AS days JOIN ({SAVED_CENTROIDS}) USING (meter_id)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY sq_distance, cluster_no) = 1"""

UNCLUSTERED_VALUES = f"""
    SELECT meter_id, metric, CASE WHEN isfinite(stored) THEN stored END AS unclustered_value
    FROM tree_results UNPIVOT INCLUDE NULLS (stored FOR metric IN ({", ".join(TREE_METRICS)}))"""

WEIGHTED_VALUES = f"""
    SELECT meter_id, k, metric,
           CASE WHEN len(parts) = len(n_per_k) AND list_count(n_per_k) = len(n_per_k)
                 AND len([x FOR x IN parts IF isfinite(x)]) = len(parts) AND list_sum(n_per_k) != 0
                THEN list_sum([pair[1] * pair[2] FOR pair IN list_zip(parts, n_per_k)]) / list_sum(n_per_k)
           END AS clustered_value
    FROM cluster_results UNPIVOT INCLUDE NULLS (parts FOR metric IN ({", ".join(TREE_METRICS)}, mlp_acc))"""

CONSOLIDATED_VALUES = f"""
    SELECT meter_id, k, metric,
           bool_or(metric = 'dtc_acc' AND clustered_value IS NULL) OVER (PARTITION BY meter_id) AS used_fallback,
           CASE WHEN used_fallback THEN unclustered_value ELSE clustered_value END AS final_value
    FROM ({WEIGHTED_VALUES}) LEFT JOIN ({UNCLUSTERED_VALUES}) USING (meter_id, metric)"""

HOURLY_LIST = (
    "["
    + ", ".join(f"avg(power) FILTER (hour(ts) = {hour})" for hour in range(24))
    + "]"
)
