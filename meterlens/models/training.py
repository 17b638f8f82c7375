"""Training row selection for per-group classifiers.

Each group is fitted on at most `spark.meterlens.maxTrainingRows` training rows. Larger groups are downsampled to
the rows with the lowest hashes. The selection is independent of invalid rows, test rows and partitioning.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from meterlens.functions.draws import random_key, uniform
from meterlens.functions.profile import HOURS
from meterlens.learners import components
from meterlens.scaling.arrays import to_matrix
from meterlens.scaling.groups import GROUP, Groups, GroupBatchFunction
from meterlens.scaling.joins import join_lookup
from meterlens.scaling.limits import MAX_TRAINING_ROWS, setting
from meterlens.storage import materialize


class Samples(NamedTuple):
    """One group's samples within a task.

    `is_learned` marks the training rows selected for fitting. `n_train` counts all training rows, selected or not.
    """

    rows: pa.Table
    features: np.ndarray
    labels: np.ndarray
    is_test: np.ndarray
    is_learned: np.ndarray
    n_train: int

    @classmethod
    def of(cls, table: pa.Table, max_rows: int) -> "Samples":
        # Row order after a shuffle is nondeterministic, so sort to make the fit reproducible.
        table = table.sort_by(
            [(name, "ascending") for name in ("sample_id", "true_label", "lot")]
        )
        is_train = table["is_train"].to_numpy()
        train_indices = np.flatnonzero(is_train)
        is_selected = is_train.copy()
        is_selected[
            train_indices[
                table["lot"].to_numpy()[train_indices].argsort(kind="stable")[max_rows:]
            ]
        ] = False
        n_train = (
            table["n_train"][0].as_py()
            if "n_train" in table.column_names
            else len(train_indices)
        )
        return cls(
            table,
            to_matrix(table["features"]),
            table["true_label"].to_numpy(),
            ~is_train,
            is_selected,
            n_train,
        )

    def training_set(self) -> tuple[np.ndarray, np.ndarray]:
        return self.features[self.is_learned], self.labels[self.is_learned].astype(
            float
        )

    def with_feature_set(self, name: str) -> "Samples":
        """Return the samples with the named feature set.

        PCA is fitted on all of a group's rows, so a partial group must include a precomputed `projection` column.
        """
        if name != "pca":
            return (
                self._replace(features=self.features[:, :HOURS])
                if name == "hours"
                else self
            )
        if "projection" in self.rows.column_names:
            return self._replace(features=to_matrix(self.rows["projection"]))
        return self._replace(features=components.project(self.features))


def select_sample_columns(samples: Groups, seed: int, *passthrough_cols: str) -> Groups:
    """Add the sampling key `lot`, then select the columns required by `Samples` and any `passthrough_cols`."""
    sampling_key = uniform(
        random_key(seed, "training", "sample_id", "true_label", "features")
    )
    keyed_samples = samples.transform(lambda df: df.withColumn("lot", sampling_key))
    return keyed_samples.select(
        "sample_id", "features", "true_label", "is_train", "lot", *passthrough_cols
    )


def train_oversized_groups(
    samples: DataFrame, fit_fn: GroupBatchFunction, output_schema: str
) -> DataFrame:
    """Apply `fit_fn` to each oversized group with training rows, downsampled to slightly above the row limit."""
    max_rows = setting(samples.sparkSession, MAX_TRAINING_ROWS)
    train_df = samples.filter("is_train")
    counts = materialize(train_df.groupBy(GROUP).agg(count("*").alias("n_train")))
    # Oversample by a margin of ten standard deviations so that the rows with the lowest `lot` all pass the filter.
    target_size = (math.sqrt(max_rows) + 10) ** 2
    candidates = join_lookup(train_df, counts, [GROUP]).filter(
        col("lot") * col("n_train") < target_size
    )
    return Groups.of_bounded(candidates, [GROUP]).apply_to_bundles(
        fit_fn, None, output_schema
    )
