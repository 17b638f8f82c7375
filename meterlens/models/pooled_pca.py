"""Distributed PCA over all input rows or per oversized group. Spark aggregates the covariances over all rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from meterlens.learners import components
from meterlens.learners.components import PrincipalComponents
from meterlens.scaling.arrays import to_list_array, to_matrix, create_small_dataframe
from meterlens.scaling.fits import apply_group_models, fit_groups, fit_pooled

_COMPONENT_SCHEMA = (
    "component_no int, variance double, variance_share double, loadings array<double>"
)


def fit(df: DataFrame) -> PrincipalComponents | None:
    """Fit PCA on the sample covariance of `features`. Return None if there are fewer than two rows."""
    model = fit_pooled(df, components.fit())
    return model if model and model.n_rows > 1 else None


def describe(df: DataFrame) -> DataFrame:
    """Return the variance and loadings of each leading component, or an empty result for fewer than two rows."""
    _, variances, variance_ratios, loadings = fit(df) or (
        0,
        np.empty(0),
        np.empty(0),
        np.empty((0, 0)),
    )
    column_data = {
        "component_no": range(1, len(loadings.T) + 1),
        "variance": variances[: len(loadings.T)],
        "variance_share": pa.array(
            variance_ratios[: len(loadings.T)], from_pandas=True
        ),
        "loadings": loadings.T.tolist(),
    }
    return create_small_dataframe(df.sparkSession, column_data, _COMPONENT_SCHEMA)


def projection(model: PrincipalComponents | None) -> Column:
    """Project `features` onto the leading components, or return them unchanged if there were too few rows to fit."""
    if model is None:
        return col("features")

    def project(features: pa.Array) -> pa.Array:
        return to_list_array(model.project(to_matrix(features)))

    return arrow_udf(project, "array<double>")("features")


def project_by_group(grouped_df: DataFrame) -> Column:
    """Project each row's `features` onto the leading components of its group."""
    group_models = fit_groups(grouped_df, lambda _: components.fit())
    return apply_group_models(
        group_models, lambda model, x: to_list_array(model.project(x)), "array<double>"
    )
