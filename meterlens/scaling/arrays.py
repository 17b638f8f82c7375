"""Conversions between array columns and NumPy."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maps column names to equal-length sequences of values.
ColumnData = Mapping[str, Sequence]


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. This is the inverse of `to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def create_small_dataframe(
    spark: SparkSession, data: ColumnData, schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a small amount of driver-side data, such as model parameters."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(pa.table(data, to_arrow_schema(schema)), schema)
