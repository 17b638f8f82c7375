"""Train and score one tampering detector per group (e.g. a meter or one of its clusters) in a single query plan.

Samples have the columns `sample_id`, `features`, `true_label` and `is_train`. Detectors are fitted on a
group's training rows and score its test rows. A score is the estimated probability of tampering. It is
null if the group has no training rows, and equals the class label if they contain only one class.

All groups use the same learners. An ordinary group is trained and scored in the same task; the models
of an oversized group are sent to the tasks that hold its test rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlens.functions.draws import DEFAULT_SEED
from meterlens.learners import curves, network, trees
from meterlens.models import pooled_pca
from meterlens.models.training import (
    Samples,
    select_sample_columns,
    train_oversized_groups,
)
from meterlens.operators.quality import ALARM_THRESHOLD, compute_pooled_metrics
from meterlens.scaling.arrays import ColumnData
from meterlens.scaling.groups import GROUP, Groups
from meterlens.scaling.joins import salt_hot_keys
from meterlens.scaling.limits import MAX_TRAINING_ROWS, setting
from meterlens.schemas import TREE_MODELS
from meterlens.storage import materialize

MODELS = (*TREE_MODELS, "mlp")
FEATURE_SETS = ("hours_stats", "hours", "pca")

_SCORE_SCHEMA = "feature_set string, model string, n_train bigint, sample_id bigint, true_label int, score double"
_METRICS_SCHEMA = (
    "n_days bigint, n_train bigint, n_test bigint, feature_set string, model string, "
    "accuracy double, auroc double, auprc double"
)


@dataclass(frozen=True)
class Detector:
    """Model and feature configuration for a detector.

    `model` is a decision tree (`dtc`), random forest (`rfc`), gradient-boosted trees (`gbt`) or a
    multilayer perceptron (`mlp`) with `hidden` layer sizes. `feature_set` is all features (`hours_stats`),
    only the hourly values (`hours`) or the per-group principal components of all features (`pca`).
    """

    model: str
    feature_set: str = "hours_stats"
    hidden: tuple[int, ...] = (60, 10)

    def __post_init__(self) -> None:
        if self.model not in MODELS or self.feature_set not in FEATURE_SETS:
            raise ValueError(
                f"{self} needs a model from {MODELS} and a feature set from {FEATURE_SETS}."
            )


TREE_DETECTORS = tuple(Detector(model) for model in TREE_MODELS)
METER_NETWORK = Detector("mlp")
# Use a smaller network, since a cluster has fewer training days than its meter.
CLUSTER_NETWORK = Detector("mlp", hidden=(50, 10))


def fit_and_score(
    samples: Groups,
    detectors: Sequence[Detector],
    seed: int = DEFAULT_SEED,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Fit the detectors per group and return one row per test row and detector.

    Each row has the `score`, the `carried` passthrough columns and the group's training row count.
    """
    max_rows = setting(samples.ordinary.sparkSession, MAX_TRAINING_ROWS)

    def score_batch(tables: list[pa.Table]) -> Iterator[ColumnData]:
        for group, scores in _score_locally(tables, detectors, seed, max_rows):
            yield _build_score_rows(group, detectors, scores, carried)

    return select_sample_columns(samples, seed, *carried).apply_to_bundles(
        score_batch,
        lambda oversized_df: _score_distributed(
            oversized_df, detectors, seed, max_rows, carried
        ),
        _build_score_schema(samples.ordinary, carried),
    )


def fit_and_measure(
    samples: Groups, detectors: Sequence[Detector], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the test `accuracy`, `auroc` and `auprc` per group and detector. Undefined metrics are null.

    `n_days` counts the group's untampered samples; `n_train` and `n_test` count both classes. An ordinary
    group is scored and evaluated in the same task, so its scores are never shuffled.
    """
    max_rows = setting(samples.ordinary.sparkSession, MAX_TRAINING_ROWS)

    def evaluate_batch(tables: list[pa.Table]) -> Iterator[ColumnData]:
        for group, detector_scores in _score_locally(tables, detectors, seed, max_rows):
            test_labels = group.labels[group.is_test]
            accuracy, auroc, auprc = zip(
                *(_compute_metrics(test_labels, scores) for scores in detector_scores)
            )
            yield {
                "n_days": [np.count_nonzero(group.labels == 0)] * len(detectors),
                "n_train": [group.n_train] * len(detectors),
                "n_test": [len(test_labels)] * len(detectors),
                "feature_set": [detector.feature_set for detector in detectors],
                "model": [detector.model for detector in detectors],
                "accuracy": accuracy,
                "auroc": auroc,
                "auprc": auprc,
            }

    def evaluate_distributed(df: DataFrame) -> DataFrame:
        keys = ["feature_set", "model"]
        metrics = compute_pooled_metrics(
            materialize(_score_distributed(df, detectors, seed, max_rows)),
            [GROUP, *keys],
        )
        counts = df.groupBy(GROUP).agg(
            count_if(col("true_label") == 0).alias("n_days"),
            count_if("is_train").alias("n_train"),
            count_if(~col("is_train")).alias("n_test"),
        )
        key_structs = (
            struct(*(lit(getattr(detector, key)).alias(key) for key in keys))
            for detector in detectors
        )
        return counts.select("*", inline(array(*key_structs))).join(
            metrics, [GROUP, *keys], "left"
        )

    return select_sample_columns(samples, seed).apply_to_bundles(
        evaluate_batch, evaluate_distributed, _METRICS_SCHEMA
    )


class _ConstantModel(NamedTuple):
    """Constant predictor for a group with a single training class. The score is NaN if it has no training rows."""

    score: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        return np.full(len(x), self.score, dtype=float)

    def numbers(self) -> np.ndarray:
        return np.array(self, dtype=float)


_Model = _ConstantModel | trees.Trees | network.Network


def _score_locally(
    tables: Sequence[pa.Table], detectors: Sequence[Detector], seed: int, max_rows: int
) -> Iterator[tuple[Samples, Sequence[np.ndarray]]]:
    """Return each group paired with the test scores of every detector. Missing scores are NaN."""
    groups = [Samples.of(table, max_rows) for table in tables]

    def score_groups(detector: Detector) -> list[np.ndarray]:
        test_groups = [
            group.with_feature_set(detector.feature_set)
            for group in groups
            if group.is_test.any()
        ]
        models = _fit_models(test_groups, detector, seed)
        scores = (
            model.probability(group.features[group.is_test])
            for group, model in zip(test_groups, models)
        )
        return [
            next(scores) if group.is_test.any() else np.empty(0) for group in groups
        ]

    return zip(groups, zip(*map(score_groups, detectors)))


def _score_distributed(
    samples: DataFrame,
    detectors: Sequence[Detector],
    seed: int,
    max_rows: int,
    carried: Sequence[str] = (),
) -> DataFrame:
    carried = (GROUP, *carried)
    schema = _build_score_schema(samples, carried)
    if any(detector.feature_set == "pca" for detector in detectors):
        samples = samples.withColumn("projection", pooled_pca.project_by_group(samples))

    def fit_batch(tables: list[pa.Table]) -> Iterator[ColumnData]:
        for table in tables:
            group = Samples.of(table, max_rows)
            models = (
                _fit_models([group.with_feature_set(det.feature_set)], det, seed)[0]
                for det in detectors
            )
            yield {
                "n_train": [group.n_train],
                "models": [[model.numbers() for model in models]],
            }

    def score_cogroup(test_table: pa.Table, model_table: pa.Table) -> pa.Table:
        if not len(test_table):
            return to_arrow_schema(schema).empty_table()
        (model_row,) = model_table.to_pylist() or [
            {"n_train": 0, "models": [[np.nan]] * len(detectors)}
        ]
        group = Samples.of(test_table, max_rows)._replace(n_train=model_row["n_train"])
        scores = []
        for detector, params in zip(detectors, model_row["models"]):
            x = group.with_feature_set(detector.feature_set).features
            scores.append(
                _deserialise_model(np.array(params), detector, x.shape[1]).probability(
                    x
                )
            )
        return pa.table(
            _build_score_rows(group, detectors, scores, carried),
            to_arrow_schema(schema),
        )

    models_df = materialize(
        train_oversized_groups(
            samples, fit_batch, "n_train bigint, models array<array<double>>"
        )
    )
    test_df, models_df, salted_keys = salt_hot_keys(
        samples.where("NOT is_train"), models_df, [GROUP]
    )
    return (
        test_df.groupBy(salted_keys)
        .cogroup(models_df.groupBy(salted_keys))
        .applyInArrow(score_cogroup, schema)
    )


def _build_score_schema(samples: DataFrame, carried: Sequence[str]) -> StructType:
    return StructType(
        [
            *StructType.fromDDL(_SCORE_SCHEMA),
            *(samples.schema[name] for name in carried),
        ]
    ).toNullable()


def _build_score_rows(
    group: Samples,
    detectors: Sequence[Detector],
    scores: Sequence[np.ndarray],
    carried: Sequence[str],
) -> ColumnData:
    detector_indices = np.arange(len(detectors)).repeat(group.is_test.sum())
    sample_indices = np.tile(np.flatnonzero(group.is_test), len(detectors))
    return {
        "feature_set": pa.array([detector.feature_set for detector in detectors]).take(
            detector_indices
        ),
        "model": pa.array([detector.model for detector in detectors]).take(
            detector_indices
        ),
        "n_train": np.full(len(detector_indices), group.n_train),
        "score": pa.array(np.concatenate(scores), from_pandas=True),
        **{
            name: group.rows[name].take(sample_indices)
            for name in ("sample_id", "true_label", *carried)
        },
    }


def _deserialise_model(params: np.ndarray, detector: Detector, n_inputs: int) -> _Model:
    if len(params) == 1:
        return _ConstantModel(*params)
    if detector.model == "mlp":
        return network.Network.from_numbers(params, n_inputs, detector.hidden)
    return (
        trees.BoostedTrees if detector.model == "gbt" else trees.Trees
    ).from_numbers(params)


def _fit_models(
    groups: Sequence[Samples], detector: Detector, seed: int
) -> list[_Model]:
    label_sets = [set(group.labels[group.is_learned].tolist()) for group in groups]
    two_class_groups = [
        group for group, labels in zip(groups, label_sets) if len(labels) == 2
    ]
    models = iter(
        _fit_two_class_models(two_class_groups, detector, seed)
        if two_class_groups
        else ()
    )
    return [
        (
            next(models)
            if len(labels) == 2
            else _ConstantModel(min(labels, default=np.nan))
        )
        for labels in label_sets
    ]


def _fit_two_class_models(
    groups: Sequence[Samples], detector: Detector, seed: int
) -> Iterable[_Model]:
    xs, ys = zip(*(group.training_set() for group in groups))
    match detector.model:
        case "dtc":
            return trees.fit_decision_trees(xs, ys)
        case "rfc":
            return (trees.fit_random_forest(x, y, seed) for x, y in zip(xs, ys))
        case "gbt":
            return trees.fit_boosted_trees(xs, ys)
        case _:
            return (
                network.fit_network(x, y, detector.hidden, seed) for x, y in zip(xs, ys)
            )


def _compute_metrics(
    labels: np.ndarray, scores: np.ndarray
) -> tuple[float | None, float | None, float | None]:
    if np.isnan(scores).all():
        return None, None, None
    return np.mean((scores > ALARM_THRESHOLD) == labels), *curves.compute_auc_metrics(
        labels, scores
    )
