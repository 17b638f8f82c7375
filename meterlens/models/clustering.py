"""K-means clustering of each meter's days on `features`, for all meters in a single query plan.

A meter's *best model* uses the k from 2 to `max_k` with the highest silhouette score; ties go to the smaller k.
If no score is positive, it falls back to a single cluster with silhouette 0.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from meterlens.functions.draws import DEFAULT_SEED
from meterlens.learners import components, kmeans
from meterlens.learners.kmeans import MAX_K, Clustering
from meterlens.learners.passes import Points, fit_locally
from meterlens.models import pooled_pca
from meterlens.scaling.arrays import ColumnData, create_small_dataframe
from meterlens.scaling.fits import (
    apply_group_models,
    results_to_dataframe,
    fit_groups,
    fit_pooled,
    to_points,
    with_draws,
)
from meterlens.scaling.groups import GROUP, Groups

_MODEL_SCHEMA = (
    "k int, n_days bigint, centres array<array<double>>, n_per_k array<bigint>, cost_per_k array<double>, "
    "cost double, silhouette double, is_best boolean"
)
_LABEL_DISTRIBUTION_SCHEMA = (
    "n_normal bigint, n_tampered bigint, k int, silhouette double, centres array<array<double>>, "
    "normal_per_k array<bigint>, tampered_per_k array<bigint>"
)
_LABEL_SCHEMA = "k int, silhouette double, cluster_no int"


def sweep_k_per_meter(
    meters: Groups, seed: int = DEFAULT_SEED, max_k: int = MAX_K
) -> DataFrame:
    """Return one model row per meter and k, for k from 2 to `max_k`, capped at the meter's number of distinct days."""

    def run_local(meter_table: pa.Table) -> ColumnData:
        return _clusterings_to_columns(
            fit_locally(
                kmeans.sweep_k(seed, max_k), to_points(_sort_rows(meter_table))
            )[1:]
        )

    def run_distributed(df: DataFrame) -> DataFrame:
        clusterings = fit_groups(df, lambda _: kmeans.sweep_k(seed, max_k))
        return results_to_dataframe(
            df.sparkSession,
            {
                meter: _clusterings_to_columns(clusterings[meter][1:])
                for meter in clusterings
            },
            _MODEL_SCHEMA,
        )

    return (
        meters.transform(with_draws)
        .select("features", "draw")
        .apply(run_local, run_distributed, _MODEL_SCHEMA)
    )


def fit_best_models(
    meters: Groups, seed: int = DEFAULT_SEED, max_k: int = MAX_K
) -> DataFrame:
    """Return one row per meter with its best model."""

    def run_local(meter_table: pa.Table) -> ColumnData:
        return _clusterings_to_columns(
            [
                fit_locally(
                    kmeans.fit_best_clustering(seed, max_k),
                    to_points(_sort_rows(meter_table)),
                )
            ]
        )

    def run_distributed(df: DataFrame) -> DataFrame:
        models = fit_groups(df, lambda _: kmeans.fit_best_clustering(seed, max_k))
        return results_to_dataframe(
            df.sparkSession,
            {meter: _clusterings_to_columns([models[meter]]) for meter in models},
            _MODEL_SCHEMA,
        )

    points = meters.transform(with_draws).select("features", "draw")
    return points.apply(run_local, run_distributed, _MODEL_SCHEMA).drop("is_best")


def sweep_k_for_fleet(
    days: DataFrame, seed: int = DEFAULT_SEED, max_k: int = MAX_K
) -> DataFrame:
    """Run the same sweep as `sweep_k_per_meter`, but cluster all meters' days together."""
    clusterings = fit_pooled(days, kmeans.sweep_k(seed, max_k)) or []
    return create_small_dataframe(
        days.sparkSession, _clusterings_to_columns(clusterings[1:]), _MODEL_SCHEMA
    )


def assign_day_clusters(
    meters: Groups,
    seed: int = DEFAULT_SEED,
    max_k: int = MAX_K,
    *,
    on_components: bool = False,
    learn_from: str | None = None,
) -> Groups:
    """Group each meter's days by their `cluster_no` under its best model, and add that model's `k` and `silhouette`.

    If `on_components` is set, days are clustered on per-meter principal components. If `learn_from` is set,
    only days where that column is true are used for training; a meter with no training days gets nulls.
    """
    label_schema = StructType.fromDDL(_LABEL_SCHEMA)
    passthrough_schema = meters.ordinary.drop(*meters.keys).schema

    def run_local(meter_table: pa.Table) -> ColumnData:
        meter_table = _sort_rows(meter_table)
        points, draws = to_points(meter_table)
        points = components.project(points) if on_components else points
        train_mask = (
            meter_table[learn_from].to_numpy()
            if learn_from
            else np.ones(len(points), bool)
        )
        train_points = Points(points[train_mask], draws[train_mask])
        best = (
            fit_locally(kmeans.fit_best_clustering(seed, max_k), train_points)
            if train_mask.any()
            else None
        )
        return {name: meter_table[name] for name in passthrough_schema.names} | dict(
            zip(label_schema.names, _predict_cluster_labels(best, points).flatten())
        )

    def run_distributed(df: DataFrame) -> DataFrame:
        points = df.withColumn("original", col("features"))
        if on_components:
            points = points.withColumn("features", pooled_pca.project_by_group(df))
        train_points = points.filter(col(learn_from)) if learn_from else points
        prediction = apply_group_models(
            fit_groups(train_points, lambda _: kmeans.fit_best_clustering(seed, max_k)),
            _predict_cluster_labels,
            _LABEL_SCHEMA,
        )
        return points.withColumns(
            {"features": col("original")}
            | {name: prediction[name] for name in label_schema.names}
        )

    return meters.transform(with_draws).subdivide(
        run_local,
        run_distributed,
        StructType([*passthrough_schema, *label_schema]),
        label_schema.names,
    )


def cluster_label_distribution(
    meters: Groups, seed: int = DEFAULT_SEED, max_k: int = MAX_K
) -> DataFrame:
    """Fit each meter's best model without using `true_label`, then count the normal and tampered days per cluster."""

    def to_result_row(best: Clustering, tampered_counts: np.ndarray) -> ColumnData:
        normal_counts = best.sizes - tampered_counts
        return _clusterings_to_columns([best]) | {
            "n_normal": [normal_counts.sum()],
            "n_tampered": [tampered_counts.sum()],
            "normal_per_k": [normal_counts],
            "tampered_per_k": [tampered_counts],
        }

    def run_local(meter_table: pa.Table) -> ColumnData:
        meter_table = _sort_rows(meter_table)
        points = to_points(meter_table)
        is_tampered = meter_table["true_label"].to_numpy() == 1
        best = fit_locally(kmeans.fit_best_clustering(seed, max_k), points)
        return to_result_row(
            best,
            np.bincount(
                kmeans.nearest_centre(points.x, best.centres)[is_tampered],
                None,
                len(best.centres),
            ),
        )

    def run_distributed(df: DataFrame) -> DataFrame:
        models = fit_groups(df, lambda _: kmeans.fit_best_clustering(seed, max_k))
        tampered_days = df.filter("true_label = 1").withColumn(
            "label", apply_group_models(models, _predict_cluster_labels, _LABEL_SCHEMA)
        )
        tampered_counts = defaultdict(lambda: np.zeros(max_k, np.int64))
        for meter, cluster_no, count in (
            tampered_days.groupBy(GROUP, "label.cluster_no").count().collect()
        ):
            tampered_counts[meter][cluster_no] = count
        results = {
            meter: to_result_row(best, tampered_counts[meter][: len(best.centres)])
            for meter, best in models.items()
        }
        return results_to_dataframe(
            df.sparkSession, results, _LABEL_DISTRIBUTION_SCHEMA
        )

    points = meters.transform(with_draws).select("features", "draw", "true_label")
    return points.apply(run_local, run_distributed, _LABEL_DISTRIBUTION_SCHEMA)


def _sort_rows(meter_table: pa.Table) -> pa.Table:
    """Sort by `draw` so floating-point sums are reproducible; row order after a shuffle is non-deterministic."""
    return meter_table.sort_by("draw")


def _predict_cluster_labels(best: Clustering | None, points: np.ndarray) -> pa.Array:
    label_type = pa.struct(
        {"k": pa.int32(), "silhouette": pa.float64(), "cluster_no": pa.int32()}
    )
    if best is None:
        return pa.nulls(len(points), label_type)
    cluster_labels = pa.array(
        [
            (len(best.centres), best.silhouette, cluster_no)
            for cluster_no in range(len(best.centres))
        ],
        label_type,
    )
    return cluster_labels.take(kmeans.nearest_centre(points, best.centres))


def _clusterings_to_columns(clusterings: list[Clustering]) -> dict[str, list]:
    best = kmeans.select_best_clustering(clusterings)
    return {
        "k": [len(clustering.centres) for clustering in clusterings],
        "n_days": [int(clustering.sizes.sum()) for clustering in clusterings],
        "centres": [clustering.centres.tolist() for clustering in clusterings],
        "n_per_k": [clustering.sizes.tolist() for clustering in clusterings],
        "cost_per_k": [clustering.costs.tolist() for clustering in clusterings],
        "cost": [float(clustering.costs.sum()) for clustering in clusterings],
        "silhouette": [clustering.silhouette for clustering in clusterings],
        "is_best": [clustering is best for clustering in clusterings],
    }
