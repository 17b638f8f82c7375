"""DuckDB SQL equivalents of the jobs in `quality`."""

_RANKABLE_ROWS = (
    "SELECT * FROM scored_days WHERE true_label IN (0, 1) AND isfinite(score)"
)

_CURVE_POINTS_TEMPLATE = f"""
    SELECT {{keys}}, score AS threshold,
           (sum(sum(true_label)) OVER (PARTITION BY {{keys}} ORDER BY score DESC))::BIGINT AS tp,
           (sum(sum(1 - true_label)) OVER (PARTITION BY {{keys}} ORDER BY score DESC))::BIGINT AS fp,
           tp / nullif(sum(sum(true_label)) OVER (PARTITION BY {{keys}}), 0) AS tp_rate,
           fp / nullif(sum(sum(1 - true_label)) OVER (PARTITION BY {{keys}}), 0) AS fp_rate,
           tp / (tp + fp) AS precision_value
    FROM ({_RANKABLE_ROWS}) GROUP BY {{keys}}, score"""

_CURVE_AREAS_TEMPLATE = f"""
    SELECT {{keys}}, max(tp) AS n_tampered, max(fp) AS n_normal, sum(roc_strip) AS auroc,
           CASE WHEN max(fp) > 0 THEN sum(pr_strip) END AS auprc
    FROM (
        SELECT *, (fp_rate - lag(fp_rate, 1, 0) OVER curve) * (tp_rate + lag(tp_rate, 1, 0) OVER curve) / 2
                   AS roc_strip,
               (tp_rate - lag(tp_rate, 1, 0) OVER curve)
                   * (precision_value + lag(precision_value, 1, precision_value) OVER curve) / 2 AS pr_strip
        FROM ({_CURVE_POINTS_TEMPLATE}) WINDOW curve AS (PARTITION BY {{keys}} ORDER BY threshold DESC)
    ) GROUP BY {{keys}}"""

_AREAS_PER_METER = f"""
    SELECT meter_id, model, coalesce(n_tampered, 0) AS n_tampered, coalesce(n_normal, 0) AS n_normal, auroc, auprc
    FROM (SELECT DISTINCT meter_id, model FROM scored_days)
    LEFT JOIN ({_CURVE_AREAS_TEMPLATE.format(keys="meter_id, model")}) USING (meter_id, model)"""

AREA_UNDER_ROC = f"SELECT * EXCLUDE (auprc) FROM ({_AREAS_PER_METER})"

AREA_UNDER_PR = f"SELECT * EXCLUDE (auroc) FROM ({_AREAS_PER_METER})"

AREA_UNDER_PR_OF_HONEST_DAYS = f"""
    WITH swapped AS (SELECT meter_id, model, 1::BIGINT - true_label AS true_label, -score AS score FROM scored_days)
    SELECT meter_id, model, auprc FROM ({_AREAS_PER_METER.replace("scored_days", "swapped")})"""

FLEET_CURVE_POINTS = _CURVE_POINTS_TEMPLATE.format(keys="model")

FLEET_CURVE_AREAS = _CURVE_AREAS_TEMPLATE.format(keys="model")

ALARM_THRESHOLDS = f"""
    WITH points AS ({FLEET_CURVE_POINTS}),
    budgets AS (SELECT DISTINCT model, unnest([0.001, 0.01, 0.05, 0.1]::DOUBLE[]) AS max_fp_rate FROM points)
    SELECT budgets.model, max_fp_rate, threshold, tp_rate, fp_rate
    FROM budgets LEFT JOIN points ON budgets.model = points.model AND fp_rate <= max_fp_rate
    QUALIFY row_number() OVER (PARTITION BY budgets.model, max_fp_rate ORDER BY threshold) = 1"""

ACCURACY_PER_METER = """
    SELECT meter_id, model,
           count(*) FILTER (true_label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (true_label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (true_label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (true_label = 1 AND prediction = 0) AS fn,
           (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy
    FROM scored_days GROUP BY 1, 2"""

DETECTION_BY_ATTACK = """
    SELECT model, attack, count(*) AS n_rows, sum(prediction)::BIGINT AS n_flagged, avg(prediction) AS flagged_share,
           count(DISTINCT meter_id) AS n_meters, sum(prediction / meter_rows) / n_meters AS mean_meter_share
    FROM (
        SELECT *, count(*) OVER (PARTITION BY model, attack, meter_id) AS meter_rows
        FROM scored_days WHERE attack BETWEEN 0 AND 6 AND prediction IN (0, 1)
    ) GROUP BY 1, 2"""

NEST_CLUSTER_METRICS = """
    SELECT meter_id, list(cluster_no ORDER BY cluster_no) AS clusters, list(n_days ORDER BY cluster_no) AS n_test_days,
           list(dtc ORDER BY cluster_no) AS dtc_acc, list(rfc ORDER BY cluster_no) AS rfc_acc,
           list(gbt ORDER BY cluster_no) AS gbt_acc
    FROM (
        SELECT meter_id, cluster_no, count(DISTINCT profile_day) AS n_days,
               avg((prediction = true_label)::INTEGER) FILTER (model = 'dtc') AS dtc,
               avg((prediction = true_label)::INTEGER) FILTER (model = 'rfc') AS rfc,
               avg((prediction = true_label)::INTEGER) FILTER (model = 'gbt') AS gbt
        FROM scored_days
        WHERE cluster_no IS NOT NULL AND model IN ('dtc', 'rfc', 'gbt')
          AND true_label IN (0, 1) AND prediction IN (0, 1)
        GROUP BY 1, 2
    ) GROUP BY 1"""
