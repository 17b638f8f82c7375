"""Distributed `learners.passes` fits for groups of any size. Each pass is one keyed aggregation over all groups."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, min_by, posexplode, xxhash64
from pyspark.sql.types import StructType

from meterlens.learners.passes import Fit, AggregationPass, Points
from meterlens.scaling.arrays import (
    ColumnData,
    to_list_array,
    to_matrix,
    create_small_dataframe,
)
from meterlens.scaling.groups import GROUP
from meterlens.storage import cached


def with_draws(rows: DataFrame) -> DataFrame:
    """Add `draw`, a pseudo-random hash of `features`, unless it was already added before a feature transformation."""
    return (
        rows
        if "draw" in rows.columns
        else rows.withColumn("draw", xxhash64("features"))
    )


def to_points(rows: pa.Table | pa.RecordBatch) -> Points:
    return Points(to_matrix(rows["features"]), rows["draw"].to_numpy())


def fit_groups[T](
    rows: DataFrame, fit_factory: Callable[[str], Fit[T]]
) -> dict[str, T]:
    """Fit one model per `GROUP` value on that group's `features`, using the fit created by `fit_factory`.

    Tasks emit only partial aggregates, and each pass collects one summary per group to the driver.
    """
    with cached(with_draws(rows).select(GROUP, "features", "draw")) as points_df:
        summaries = {
            group: None for (group,) in points_df.select(GROUP).distinct().collect()
        }
        fits = {group: fit_factory(group) for group in summaries}
        models = {}
        while summaries:
            passes = {}
            for group, summary in summaries.items():
                try:
                    passes[group] = fits[group].send(summary)
                except StopIteration as stop:
                    models[group] = stop.value
            summaries = _compute_summaries(points_df, passes) if passes else {}
    return models


def fit_pooled[T](rows: DataFrame, fit: Fit[T]) -> T | None:
    """Fit a single model on all rows. Return None if the input is empty."""
    return fit_groups(rows.withColumn(GROUP, lit("")), lambda _: fit).get("")


def apply_group_models[T](
    models: Mapping[str, T],
    apply_fn: Callable[[T | None, np.ndarray], pa.Array],
    return_type: str,
) -> Column:
    """Return a column that calls `apply_fn` with each group's model (None if missing) and its `features`."""

    def evaluate(groups: pa.Array, features: pa.Array) -> pa.Array:
        x = to_matrix(features)
        group_indices = _row_indices_by_group(groups)
        results = pa.concat_arrays(
            [
                apply_fn(models.get(group), x[indices])
                for group, indices in group_indices.items()
            ]
        )
        return results.take(np.concatenate(list(group_indices.values())).argsort())

    return arrow_udf(evaluate, return_type)(GROUP, "features")


def results_to_dataframe(
    spark: SparkSession, results: Mapping[str, ColumnData], schema_ddl: str
) -> DataFrame:
    """Combine small per-group results into one DataFrame with a `GROUP` column."""
    column_names = StructType.fromDDL(schema_ddl).names
    data = {
        name: [value for result in results.values() for value in result[name]]
        for name in column_names
    }
    groups = [
        group for group, result in results.items() for _ in result[column_names[0]]
    ]
    return create_small_dataframe(
        spark, {GROUP: groups, **data}, f"{GROUP} string, {schema_ddl}"
    )


def _compute_summaries(
    points_df: DataFrame, passes: Mapping[str, AggregationPass]
) -> dict[str, np.ndarray]:
    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, indices in _row_indices_by_group(batch[GROUP]).items():
                if group in passes:
                    matrix = passes[group].summarise(to_points(batch.take(indices)))
                    columns = [
                        pa.repeat(group, len(matrix)),
                        np.arange(len(matrix)),
                        to_list_array(matrix),
                    ]
                    yield pa.record_batch(columns, [GROUP, "row", "values"])

    cells_df = points_df.mapInArrow(
        summarise_partition, f"{GROUP} string, row bigint, values array<double>"
    ).select(
        GROUP,
        "row",
        col("values")[0].alias("first"),
        posexplode("values").alias("column", "value"),
    )
    aggregated = cells_df.groupBy(GROUP, "row", "column").agg(
        F.sum("value").alias("total"), min_by("value", "first").alias("least")
    )
    aggregated = aggregated.toArrow().sort_by(
        [("row", "ascending"), ("column", "ascending")]
    )
    summaries = {}
    for group, indices in _row_indices_by_group(
        aggregated[GROUP].combine_chunks()
    ).items():
        values = (
            aggregated["least" if passes[group].keeps_least else "total"]
            .take(indices)
            .to_numpy()
        )
        summaries[group] = values.reshape(
            aggregated["row"][indices[-1]].as_py() + 1, -1
        )
    return summaries


def _row_indices_by_group(groups: pa.Array) -> dict[str, np.ndarray]:
    encoded = groups.dictionary_encode()
    codes = encoded.indices.to_numpy()
    return dict(
        zip(
            encoded.dictionary.to_pylist(),
            np.split(codes.argsort(kind="stable"), np.bincount(codes).cumsum()),
        )
    )
