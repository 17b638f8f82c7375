"""DuckDB SQL equivalents of the `clustering` jobs that involve no training."""

from meterlens.plans.inputs_sql import ASSIGNED_DAYS, SAVED_CENTROIDS, VALID_DAYS

ASSIGN_SAVED_CLUSTERS = f"""
    SELECT row_no, days.meter_id, days.profile_day, cluster_no, sq_distance
    FROM ({VALID_DAYS}) AS days LEFT JOIN ({ASSIGNED_DAYS}) USING (row_no)"""

SAVED_CLUSTER_SIZES = f"""
    SELECT meter_id, cluster_no, count(row_no) AS n_days, coalesce(sum(sq_distance), 0) AS cost,
           count(row_no) > 200 AS is_large
    FROM ({SAVED_CENTROIDS}) LEFT JOIN ({ASSIGNED_DAYS}) USING (meter_id, cluster_no) GROUP BY 1, 2"""

# Computes the silhouette score directly from pairwise distances, so it is only suitable for small tables.
SAVED_MODEL_SILHOUETTE = f"""
    WITH days AS MATERIALIZED ({ASSIGNED_DAYS}),
    gaps AS (
        SELECT one.row_no, one.cluster_no = other.cluster_no AS is_own, other.cluster_no,
               avg(list_distance(one.features, other.features) ** 2) AS gap
        FROM days AS one JOIN days AS other ON one.meter_id = other.meter_id AND one.row_no != other.row_no
        GROUP BY 1, 2, 3
    ),
    sides AS (SELECT row_no, min(gap) FILTER (is_own) AS a, min(gap) FILTER (NOT is_own) AS b FROM gaps GROUP BY 1)
    SELECT meter_id, count(*) AS n_days, count(DISTINCT cluster_no)::INTEGER AS n_clusters,
           CASE WHEN n_clusters > 1 THEN avg(CASE WHEN a != b THEN (b - a) / greatest(a, b) ELSE 0 END) END
               AS silhouette
    FROM days LEFT JOIN sides USING (row_no) GROUP BY 1"""
