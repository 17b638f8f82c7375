"""Per-meter random forests, serialised as table rows so that they can be stored and used for scoring later.

Each row holds the flattened arrays of `learners.trees.Trees`.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from meterlens.functions.draws import DEFAULT_SEED
from meterlens.learners import trees
from meterlens.learners.trees import Trees
from meterlens.models.training import (
    Samples,
    select_sample_columns,
    train_oversized_groups,
)
from meterlens.operators.samples import build_balanced_samples
from meterlens.scaling.arrays import ColumnData, to_matrix
from meterlens.scaling.groups import Groups
from meterlens.scaling.joins import salt_hot_keys
from meterlens.scaling.limits import MAX_TRAINING_ROWS, setting

_FOREST_SCHEMA = (
    "n_history bigint, feature array<int>, threshold array<double>, leaf array<double>"
)
SCORE_SCHEMA = "n_history bigint, score double"


def fit_forests(history: Groups, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train one forest per meter to distinguish its `n_history` valid days from tampered copies."""
    max_rows = setting(history.ordinary.sparkSession, MAX_TRAINING_ROWS)

    def fit_batch(tables: list[pa.Table]) -> Iterator[ColumnData]:
        for table in tables:
            samples = Samples.of(table, max_rows)
            forest = trees.fit_random_forest(*samples.training_set(), seed)
            forest_columns = {
                name: [array.ravel()] for name, array in forest._asdict().items()
            }
            yield {"n_history": [samples.n_train // 2], **forest_columns}

    samples = history.transform(
        lambda days: build_balanced_samples(days, seed).withColumn(
            "is_train", lit(True)
        )
    )
    return select_sample_columns(samples, seed).apply_to_bundles(
        fit_batch,
        lambda oversized_df: train_oversized_groups(
            oversized_df, fit_batch, _FOREST_SCHEMA
        ),
        _FOREST_SCHEMA,
    )


def score_with_forests(days: DataFrame, forests: DataFrame) -> DataFrame:
    """Score each day with its meter's forest, replacing `features` with `n_history` and `score`.

    Meters without a forest get 0 and null, respectively. A forest is much larger than a day's row, so a
    cogroup is used instead of a join to avoid copying it onto every row.
    """
    passthrough_schema = days.drop("features").schema

    def score_cogroup(day_table: pa.Table, forest_table: pa.Table) -> pa.Table:
        n_history, scores = 0, [None] * len(day_table)
        if len(forest_table) and len(day_table):
            arrays = (forest_table[name][0].values.to_numpy() for name in Trees._fields)
            forest = Trees(
                *(array.reshape(trees.ENSEMBLE_SIZE, -1) for array in arrays)
            )
            n_history = forest_table["n_history"][0].as_py()
            scores = forest.probability(to_matrix(day_table["features"]))
        result = day_table.select(passthrough_schema.names).append_column(
            "n_history", pa.repeat(n_history, len(day_table))
        )
        return result.append_column("score", pa.array(scores, pa.float64()))

    days, forests, salted_keys = salt_hot_keys(days, forests, ["meter_id"])
    cogrouped = days.groupBy(salted_keys).cogroup(forests.groupBy(salted_keys))
    return cogrouped.applyInArrow(
        score_cogroup,
        StructType([*passthrough_schema, *StructType.fromDDL(SCORE_SCHEMA)]),
    )
