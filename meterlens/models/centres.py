"""Operations on stored clustering models, each consisting of a `meter_id` and its list of `centres`."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    expr,
    forall,
    greatest,
    lit,
    posexplode,
    size,
    when,
    zip_with,
)

from meterlens.functions.lists import (
    collect_in_order,
    aggregate_by_index,
    squared_distances,
    squared_norm,
)
from meterlens.functions.numbers import has_finite_values
from meterlens.functions.profile import N_FEATURES
from meterlens.functions.projection import with_projection_barrier
from meterlens.learners import kmeans
from meterlens.learners.passes import Points, fit_locally
from meterlens.scaling.arrays import ColumnData, to_matrix
from meterlens.scaling.fits import results_to_dataframe, fit_groups
from meterlens.scaling.groups import GROUP, Groups
from meterlens.scaling.joins import join_lookup
from meterlens.storage import materialize

REFIT_ITERATIONS = 20

_CLUSTER_KEY = ["meter_id", "cluster_no"]
_REFIT_SCHEMA = "centres array<array<double>>, n_per_k array<bigint>"


def is_valid_model() -> Column:
    """Check that a model has centres and that each has a finite value for every feature. Never null."""
    all_finite = forall("centres", lambda centre: has_finite_values(centre, N_FEATURES))
    return coalesce((size("centres") > 0) & all_finite, lit(False))


def assign(days: DataFrame, models: DataFrame, how: str = "inner") -> DataFrame:
    """Add `cluster_no`, the index of the meter's nearest centre, and `sq_distance`, the squared distance to it.

    Ties go to the lowest index. Use a `left` join to keep days that have no valid model.
    """
    min_distance = array_min("_distances")
    nearest = with_projection_barrier(
        cluster_no=(array_position("_distances", min_distance) - 1).cast("int"),
        sq_distance=min_distance,
    )
    with_centres = join_lookup(days, _filter_valid_models(models), ["meter_id"], how)
    with_distances = with_centres.withColumn(
        "_distances", squared_distances("features", "centres")
    )
    return with_distances.select(*days.columns, nearest)


def cluster_sizes(days: DataFrame, models: DataFrame) -> DataFrame:
    """Return the size (`n_days`) and sum of squared distances (`cost`) of every cluster in each valid model."""
    centres = (
        _filter_valid_models(models)
        .select("meter_id", posexplode("centres").alias("cluster_no", "centre"))
        .drop("centre")
    )
    totals = assign(days, models).groupBy(*_CLUSTER_KEY)
    totals = totals.agg(count("*").alias("n_days"), F.sum("sq_distance").alias("cost"))
    return centres.join(totals, _CLUSTER_KEY, "left").fillna(0, ["n_days", "cost"])


def silhouette_scores(days: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each meter's mean silhouette score using squared distance; null if all its days are in one cluster.

    The mean squared distance from a day to a cluster's members equals its squared distance to the cluster
    mean plus the cluster variance, which avoids computing pairwise distances.
    """
    assigned = materialize(assign(days, models))
    distances_to_means = squared_distances("features", "means")
    mean_distances = (
        join_lookup(assigned, materialize(_cluster_moments(assigned)), ["meter_id"])
        .withColumn(
            "own", (array_position("cluster_nos", col("cluster_no")) - 1).cast("int")
        )
        .withColumn(
            "gaps",
            zip_with(
                distances_to_means,
                "spreads",
                lambda sq_distance, variance: sq_distance + variance,
            ),
        )
        .selectExpr(
            "meter_id",
            "size(sizes) AS n_clusters",
            "try_divide(gaps[own] * sizes[own], sizes[own] - 1) AS inside",
            "array_min(filter(gaps, (gap, i) -> i != own)) AS outside",
        )
    )
    score = expr(
        "coalesce(try_divide(outside - inside, greatest(inside, outside)), 0D)"
    )
    return mean_distances.groupBy("meter_id").agg(
        count("*").alias("n_days"),
        F.max("n_clusters").alias("n_clusters"),
        avg(when(col("n_clusters") > 1, score)).alias("silhouette"),
    )


def refit(
    days: DataFrame, models: DataFrame, iterations: int = REFIT_ITERATIONS
) -> DataFrame:
    """Warm-start k-means from each valid model's centres. Invalid models are passed through unchanged.

    Adds `n_per_k`, the number of days assigned to each centre in the last iteration; it is null for invalid models.
    """
    # Union each model with its meter's days as one extra row, to avoid joining it onto every day.
    days_and_models = days.select("meter_id", "features").unionByName(
        _filter_valid_models(models), allowMissingColumns=True
    )

    def to_result_row(
        centres: np.ndarray, sizes: np.ndarray | None = None
    ) -> ColumnData:
        return {
            "centres": [centres.tolist()],
            "n_per_k": [[0] * len(centres) if sizes is None else sizes.tolist()],
        }

    def run_local(meter_table: pa.Table) -> ColumnData:
        initial_centres = np.array(meter_table["centres"].drop_null().to_pylist())
        points = meter_table["features"].drop_null()
        if not len(initial_centres):
            return {"centres": [], "n_per_k": []}
        if not len(points):
            return to_result_row(initial_centres[0])
        return to_result_row(
            *fit_locally(
                kmeans.run_lloyd(initial_centres[0], iterations),
                Points(to_matrix(points)),
            )
        )

    def run_distributed(df: DataFrame) -> DataFrame:
        initial_centres = {
            meter: np.array(centres)
            for meter, centres in df.select(GROUP, "centres").dropna().collect()
        }
        points = df.filter(
            col(GROUP).isin(list(initial_centres)) & col("features").isNotNull()
        )
        fits = fit_groups(
            points, lambda meter: kmeans.run_lloyd(initial_centres[meter], iterations)
        )
        results = {
            meter: to_result_row(*fits.get(meter, [centres]))
            for meter, centres in initial_centres.items()
        }
        return results_to_dataframe(df.sparkSession, results, _REFIT_SCHEMA)

    refitted = Groups.of(days_and_models, ["meter_id"]).apply(
        run_local, run_distributed, _REFIT_SCHEMA
    )
    return refitted.unionByName(
        models.filter(~is_valid_model()).select("meter_id", "centres"),
        allowMissingColumns=True,
    )


def _filter_valid_models(models: DataFrame) -> DataFrame:
    return models.filter(is_valid_model()).select("meter_id", "centres")


def _cluster_moments(assigned: DataFrame) -> DataFrame:
    """Return one row per meter with parallel arrays of its non-empty clusters' indices, sizes, means and variances."""
    clusters = assigned.withColumn("square", squared_norm("features")).groupBy(
        *_CLUSTER_KEY
    )
    clusters = clusters.agg(
        count("*").alias("size"),
        aggregate_by_index("avg(features[{i}])", N_FEATURES).alias("mean"),
        avg("square").alias("mean_square"),
    ).withColumn(
        "spread", greatest(col("mean_square") - squared_norm("mean"), lit(0.0))
    )
    column_names = ("cluster_no", "size", "mean", "spread")
    return clusters.groupBy("meter_id").agg(
        *(
            collect_in_order("cluster_no", name).alias(f"{name}s")
            for name in column_names
        )
    )
