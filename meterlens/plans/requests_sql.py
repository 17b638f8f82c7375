"""DuckDB SQL equivalents of the jobs in `requests` that do not use random numbers."""

from meterlens.plans.inputs_sql import CONSOLIDATED_VALUES, UNCLUSTERED_VALUES

LOOKUP_PROFILES = r"""
    WITH asked AS (
        SELECT request_id, meter_id,
               CASE WHEN regexp_full_match(year_text, '\d{4}') AND year_text != '0000'
                     AND regexp_full_match(month_text, '\d\d?') AND regexp_full_match(day_text, '\d\d?')
                    THEN try_cast(concat_ws('-', year_text, month_text, day_text) AS DATE) END AS profile_day
        FROM form_requests WHERE button = 'Show'
    )
    SELECT request_id, profile_day,
           CASE WHEN profile_day IS NULL THEN 'bad_date' WHEN row_no IS NULL THEN 'not_found' ELSE 'found' END
               AS status,
           row_no, power
    FROM asked LEFT JOIN day_profiles USING (meter_id, profile_day)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY row_no DESC) = 1"""

LOOKUP_METRICS = f"""
    WITH answers AS (
        SELECT meter_id, false AS is_clustered, metric, unclustered_value AS answer FROM ({UNCLUSTERED_VALUES})
        UNION ALL SELECT meter_id, true, metric, final_value FROM ({CONSOLIDATED_VALUES})
    ),
    asked AS (
        SELECT request_id, meter_id, clustering IS DISTINCT FROM 'None' AS is_clustered,
               CASE classification WHEN 'Decision Tree' THEN 'dtc' WHEN 'Random Forest' THEN 'rfc'
                                   WHEN 'Gradient Boosting' THEN 'gbt' END AS model
        FROM form_requests WHERE button = 'Run'
    )
    SELECT request_id, meter_id, max(answer) FILTER (metric = model || '_acc') AS accuracy,
           max(answer) FILTER (metric = model || '_auroc') AS auroc,
           max(answer) FILTER (metric = model || '_auprc') AS auprc
    FROM asked LEFT JOIN answers USING (meter_id, is_clustered) GROUP BY 1, 2"""
