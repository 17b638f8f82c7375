"""Per-meter and fleet-wide clustering of daily profiles, PCA, and maintenance of saved models.

Days are compared on their 28 unscaled features. Costs and silhouette scores use the squared Euclidean distance.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from meterlens.functions.draws import DEFAULT_SEED
from meterlens.functions.lists import length
from meterlens.learners.kmeans import MAX_K
from meterlens.models import centres, clustering, pooled_pca
from meterlens.operators.profiles import PROFILE_COLUMNS, without_features
from meterlens.plans.inputs import (
    load_day_features,
    load_day_features_by_meter,
    load_labelled_samples_by_meter,
    load_models,
)
from meterlens.scaling.fits import with_draws
from meterlens.storage import materialize, store_table

LARGE_CLUSTER_DAYS = 200

_SUMMARY = ("meter_id", "n_days", "k", "silhouette", "n_per_k")


def cluster_meters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    max_k: int = MAX_K,
) -> DataFrame:
    """Cluster each meter's daily profiles and save its best k-means model.

    Writes `saved_models`: one row per meter, with the k that maximises the silhouette score, the centroids
    and the cluster sizes. The saved-model jobs accept this table as input.
    """
    models = clustering.fit_best_models(
        load_day_features_by_meter(spark, data_dir), seed, max_k
    )
    return store_table(models.select(*_SUMMARY, "centres"), "saved_models", output)


def kmeans_sweep(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, max_k: int = MAX_K
) -> DataFrame:
    """Compute each meter's k-means cost and silhouette score for every k from 2 to 7, and flag the best k.

    The result can be used for an elbow plot. A meter with fewer distinct days than k has no row for that k.
    """
    sweep_results = clustering.sweep_k_per_meter(
        load_day_features_by_meter(spark, data_dir), seed, max_k
    )
    return sweep_results.select(
        "meter_id", "k", "n_days", "centres", "cost", "silhouette", "is_best"
    )


def attach_clusters(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, max_k: int = MAX_K
) -> DataFrame:
    """Cluster each meter's valid days and return every day with its cluster assignment."""
    assignments = clustering.assign_day_clusters(
        load_day_features_by_meter(spark, data_dir), seed, max_k
    ).rows()
    return without_features(assignments).select(
        *PROFILE_COLUMNS, "k", "silhouette", "cluster_no"
    )


def cluster_meters_pca(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    max_k: int = MAX_K,
) -> DataFrame:
    """Cluster each meter's days after projecting the features onto ten fleet-wide principal components.

    Writes `component_clusters`, with silhouette scores computed on the projected features.
    """
    projection = pooled_pca.projection(
        pooled_pca.fit(load_day_features(spark, data_dir))
    )
    meter_groups = load_day_features_by_meter(spark, data_dir)
    meter_groups = meter_groups.transform(
        lambda days: with_draws(days).withColumn("features", projection)
    )
    return store_table(
        clustering.fit_best_models(meter_groups, seed, max_k).select(*_SUMMARY),
        "component_clusters",
        output,
    )


def cluster_mixed_days(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, max_k: int = MAX_K
) -> DataFrame:
    """Cluster each meter's normal and tampered days together to check whether they separate without labels.

    Returns one row per meter, with its best model and the label counts of each cluster.
    """
    return clustering.cluster_label_distribution(
        load_labelled_samples_by_meter(spark, data_dir), seed, max_k
    )


def cluster_fleet_days(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, max_k: int = MAX_K
) -> DataFrame:
    """Find the fleet's typical load shapes by clustering all days together, for every k from 2 to 7.

    Returns one row per k and cluster. `is_best` flags the rows of the k with the highest silhouette score.
    """
    sweep_results = clustering.sweep_k_for_fleet(
        load_day_features(spark, data_dir), seed, max_k
    )
    return sweep_results.select(
        "*", posexplode("centres").alias("cluster_no", "centre")
    ).selectExpr(
        "k",
        "cluster_no",
        "n_days AS total_days",
        "n_per_k[cluster_no] AS n_days",
        "centre",
        "cost_per_k[cluster_no] AS cost",
        "silhouette",
        "is_best",
    )


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top ten principal components of the fleet's day features and their explained variance."""
    return pooled_pca.describe(load_day_features(spark, data_dir))


def pca_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the 28 features of every valid day onto the fleet's ten principal components.

    The features are not centred first. PCA cannot be fitted on a single day, so that input returns no rows.
    """
    days = load_day_features(spark, data_dir)
    pca_model = pooled_pca.fit(days)
    projected = days.filter(lit(pca_model is not None)).withColumn(
        "projection", pooled_pca.projection(pca_model)
    )
    return projected.withColumn("projection_length", length("projection")).drop(
        "features"
    )


def assign_saved_clusters(
    spark: SparkSession, data_dir: str, models_path: str | None = None
) -> DataFrame:
    """Assign every valid day to the nearest centroid of its meter's saved model, or null if there is no valid model.

    A model is valid if each of its centroids has 28 finite values.
    """
    return centres.assign(
        *_load_features_and_models(spark, data_dir, models_path), "left"
    ).drop("features")


def saved_cluster_sizes(
    spark: SparkSession,
    data_dir: str,
    large_above: int = LARGE_CLUSTER_DAYS,
    models_path: str | None = None,
) -> DataFrame:
    """Compute the day count and cost of each cluster in each saved model, and flag the large clusters.

    A large cluster has enough days to train a dedicated detector. Empty clusters are included.
    """
    sizes = centres.cluster_sizes(
        *_load_features_and_models(spark, data_dir, models_path)
    )
    return sizes.withColumn("is_large", col("n_days") > large_above)


def saved_model_silhouette(
    spark: SparkSession, data_dir: str, models_path: str | None = None
) -> DataFrame:
    """Compute each saved model's silhouette score on its meter's current days to find models that need refitting."""
    return centres.silhouette_scores(
        *_load_features_and_models(spark, data_dir, models_path)
    )


def refit_saved_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    iterations: int = centres.REFIT_ITERATIONS,
    models_path: str | None = None,
) -> DataFrame:
    """Refit stale models by warm-starting k-means from their saved centroids, and write the updated models.

    Cluster numbers are preserved. Writes `cluster_models`, which also retains the invalid models and can be
    passed to the saved-model jobs as `models_path`. Returns one row per refitted centroid.
    """
    models = centres.refit(
        *_load_features_and_models(spark, data_dir, models_path), iterations
    )
    # Materialize first, because `models_path` may point to the table that is about to be overwritten.
    saved_models = store_table(
        materialize(models) if models_path else models, "cluster_models", output
    )
    refitted = saved_models.filter(col("n_per_k").isNotNull())
    return refitted.select(
        "*", posexplode("centres").alias("cluster_no", "centre")
    ).selectExpr("meter_id", "cluster_no", "centre", "n_per_k[cluster_no] AS n_days")


def _load_features_and_models(
    spark: SparkSession, data_dir: str, models_path: str | None
) -> tuple[DataFrame, DataFrame]:
    return load_day_features(spark, data_dir), load_models(spark, data_dir, models_path)
