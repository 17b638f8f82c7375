"""MLlib classifiers trained on all input samples rather than per group."""

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, xxhash64

from meterlens.functions.draws import DEFAULT_SEED
from meterlens.learners import descent, trees
from meterlens.models.pooled_network import fit_pooled_network
from meterlens.scaling.limits import choose_partition_count
from meterlens.storage import materialize

# Declaring two classes in the column metadata saves MLlib a pass over the labels.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# Training makes many short passes, so startup overhead would dominate smaller tasks.
_MIN_ROWS_PER_TASK = 8000
# Below this row count, the overhead of starting Python tasks on every MLP pass outweighs NumPy's speedup.
_MIN_ROWS_FOR_NUMPY = 100_000


def fit_classifier(
    train_df: DataFrame,
    model: str,
    hidden: Sequence[int] = (),
    seed: int = DEFAULT_SEED,
) -> PipelineModel:
    """Train a `dtc`, `rfc`, `gbt` or `mlp` classifier and return a pipeline that can be saved and loaded.

    `hidden` sets the hidden layer sizes for `mlp`. If the training data has only one class, every score
    is that class label; if it is empty, every score is null.
    """
    n_rows, tampered_rate = train_df.agg(count("*"), avg("true_label")).first()
    if tampered_rate in (None, 0, 1):
        statement = f"SELECT *, double({'NULL' if tampered_rate is None else tampered_rate}) AS score FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=statement)])
    repartitioned_df = _repartition_deterministically(train_df, n_rows)
    if model == "mlp" and n_rows >= _MIN_ROWS_FOR_NUMPY:
        return PipelineModel(
            [fit_pooled_network(repartitioned_df, n_rows, hidden, seed)]
        )
    rows = _to_vectors(repartitioned_df)
    return PipelineModel([_estimator(model, rows, hidden, seed).fit(rows)])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add `score`, the estimated probability of tampering. Supports streaming DataFrames."""
    scored_df = model.transform(rows.withColumn("vector", array_to_vector("features")))
    if "probability" in scored_df.columns:
        scored_df = scored_df.withColumn("score", vector_to_array("probability")[1])
    return scored_df.select(*rows.columns, "score")


def _repartition_deterministically(train_df: DataFrame, n_rows: int) -> DataFrame:
    """Partition and sort by a row hash. MLlib samples by position, so reproducible fits need a deterministic layout."""
    n_partitions = min(
        choose_partition_count(train_df.sparkSession, n_rows),
        1 + n_rows // _MIN_ROWS_PER_TASK,
    )
    row_hash = xxhash64("sample_id", "true_label")
    return train_df.repartition(n_partitions, row_hash).sortWithinPartitions(row_hash)


def _to_vectors(df: DataFrame) -> DataFrame:
    label = col("true_label").alias("label", metadata=_BINARY_LABEL)
    return materialize(df.select(array_to_vector("features").alias("vector"), label))


def _estimator(
    model: str, rows: DataFrame, hidden: Sequence[int], seed: int
) -> Estimator:
    common_params = {"featuresCol": "vector", "seed": seed}
    tree_params = {
        "maxDepth": trees.TREE_DEPTH,
        "maxBins": trees.MAX_BINS,
        **common_params,
    }
    match model:
        case "dtc":
            return DecisionTreeClassifier(**tree_params)
        case "rfc":
            return RandomForestClassifier(numTrees=trees.ENSEMBLE_SIZE, **tree_params)
        case "gbt":
            return GBTClassifier(
                maxIter=trees.ENSEMBLE_SIZE,
                stepSize=trees.BOOSTING_LEARNING_RATE,
                **tree_params,
            )
        case "mlp":
            layers = [len(rows.first().vector), *hidden, 2]
            return MultilayerPerceptronClassifier(
                layers=layers, maxIter=descent.MAX_ITERATIONS, **common_params
            )
    raise ValueError(f"Unknown model {model!r}.")
