"""DuckDB SQL equivalents of the jobs in `results`."""

from meterlens.plans.inputs_sql import (
    CONSOLIDATED_VALUES,
    UNCLUSTERED_VALUES,
    WEIGHTED_VALUES,
)
from meterlens.schemas import CLUSTER_METRICS, TREE_METRICS

_LATEST_FIXES = """
    SELECT meter_id, metric, arg_max(new_value, fix_id) AS new_value
    FROM metric_fixes WHERE isfinite(new_value) GROUP BY 1, 2"""

_SUMMARY_STATISTICS = """
    SELECT metric, count(figure) AS n_meters, avg(figure) AS mean_value, stddev_samp(figure) AS std_value,
           min(figure) AS min_value, quantile_cont(figure, 0.25) AS q25, quantile_cont(figure, 0.5) AS q50,
           quantile_cont(figure, 0.75) AS q75, max(figure) AS max_value
    FROM (SELECT unnest({metrics}) AS metric) LEFT JOIN figures USING (metric) GROUP BY 1"""

WEIGHTED_METRICS = f"SELECT meter_id, metric, clustered_value AS weighted_value FROM ({WEIGHTED_VALUES})"

CONSOLIDATE_RESULTS = f"""
    SELECT meter_id, k,
           {", ".join(f"max(final_value) FILTER (metric = '{name}') AS {name}_agg" for name in TREE_METRICS)},
           used_fallback
    FROM ({CONSOLIDATED_VALUES}) GROUP BY meter_id, k, used_fallback"""

BEST_OF_METRICS = f"""
    SELECT meter_id, metric, unclustered_value, clustered_value,
           greatest(unclustered_value, clustered_value) AS best_value,
           CASE WHEN best_value IS NULL THEN NULL
                WHEN unclustered_value IS NULL OR clustered_value > unclustered_value + 1e-9 THEN 'clustered'
                ELSE 'unclustered' END AS winner
    FROM ({UNCLUSTERED_VALUES}) LEFT JOIN ({WEIGHTED_VALUES}) USING (meter_id, metric)"""

CLUSTERING_GAIN_BY_K = f"""
    SELECT k, metric, count(*) AS n_meters, avg(unclustered_value) AS mean_unclustered,
           avg(clustered_value) AS mean_clustered,
           count(*) FILTER (clustered_value > unclustered_value + 1e-9) AS n_better,
           count(*) FILTER (clustered_value < unclustered_value - 1e-9) AS n_worse
    FROM ({UNCLUSTERED_VALUES}) JOIN ({WEIGHTED_VALUES}) USING (meter_id, metric)
    WHERE unclustered_value IS NOT NULL AND clustered_value IS NOT NULL GROUP BY 1, 2"""

OVERRIDE_METRICS = f"""
    SELECT meter_id, {", ".join(f"coalesce(fixes['{name}'], {name}) AS {name}" for name in TREE_METRICS)},
           coalesce(cardinality(fixes), 0)::INTEGER AS n_overridden
    FROM tree_results LEFT JOIN (
        SELECT meter_id, map(list(metric), list(new_value)) AS fixes
        FROM ({_LATEST_FIXES}) WHERE metric IN {TREE_METRICS} GROUP BY 1
    ) USING (meter_id)"""

DESCRIBE_METRICS = f"""
    WITH figures AS (SELECT metric, unclustered_value AS figure FROM ({UNCLUSTERED_VALUES}))
    {_SUMMARY_STATISTICS.format(metrics=list(TREE_METRICS))}"""

DESCRIBE_WEIGHTED_METRICS = f"""
    WITH figures AS (SELECT metric, clustered_value AS figure FROM ({WEIGHTED_VALUES}))
    {_SUMMARY_STATISTICS.format(metrics=list(CLUSTER_METRICS))}"""

DESCRIBE_CLUSTERINGS = f"""
    WITH figures AS (
        SELECT 'k' AS metric, k::DOUBLE AS figure FROM cluster_results
        UNION ALL
        SELECT 'silhouette', silhouette FROM cluster_results WHERE isfinite(silhouette)
    )
    {_SUMMARY_STATISTICS.format(metrics=["k", "silhouette"])}"""

MISSING_METRIC_AUDIT = f"""
    SELECT *, count(*) OVER (PARTITION BY source_table, metric) AS n_missing
    FROM (
        SELECT 'tree_results' AS source_table, meter_id, metric
        FROM ({UNCLUSTERED_VALUES}) WHERE unclustered_value IS NULL
        UNION ALL
        SELECT 'cluster_results', meter_id, metric
        FROM ({WEIGHTED_VALUES}) WHERE clustered_value IS NULL AND metric != 'mlp_acc'
    )"""

BEST_RESULTS_REPORT = f"""
    WITH corrected AS (
        SELECT weighted.meter_id, weighted.metric, coalesce(new_value, clustered_value) AS clustered_value
        FROM ({WEIGHTED_VALUES}) AS weighted LEFT JOIN ({_LATEST_FIXES}) AS fixes
          ON fixes.meter_id = weighted.meter_id AND fixes.metric = weighted.metric || '_agg'
    ),
    figures AS (
        SELECT metric, greatest(unclustered_value, clustered_value) AS figure
        FROM ({UNCLUSTERED_VALUES}) LEFT JOIN corrected USING (meter_id, metric)
    )
    {_SUMMARY_STATISTICS.format(metrics=list(TREE_METRICS))}"""
