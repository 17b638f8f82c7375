"""Helpers for comparing results, and NumPy reference implementations."""

import json
import math
import threading
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from meterlens.plans.inputs_sql import DAY_FEATURES
from meterlens.plans.training_data_sql import ASSEMBLE_FEATURES
from meterlens.schemas import SCHEMAS
from meterlens.sources.tables import table_path

RESULT_COLUMNS = json.loads(Path(__file__).with_name("result_columns.json").read_text())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss once per Spark job by dropping shuffle output while a stage is partially complete.

    The remaining tasks then read recomputed shuffle output.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    affected_jobs = set()

    def inject_failures() -> None:
        while not stop_event.wait(0.002):
            active_jobs = frozenset(status_tracker.getActiveJobsIds())
            for stage in filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            ):
                if (
                    active_jobs not in affected_jobs
                    and 0 < stage.numCompletedTasks < stage.numTasks
                ):
                    map_output_tracker.removeOutputsOnExecutor("driver")
                    affected_jobs.add(active_jobs)

    multi_wave_conf = {
        "spark.sql.shuffle.partitions": 9,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, multi_wave_conf), ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert affected_jobs, "No stage ran long enough to lose anything."


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def day_features(data_dir: str) -> pd.DataFrame:
    return (
        run_sql(DAY_FEATURES, data_dir)
        .to_pandas()
        .sort_values("row_no", ignore_index=True)
    )


def load_labelled_features(data_dir: str) -> pd.DataFrame:
    return (
        run_sql(ASSEMBLE_FEATURES, data_dir)
        .to_pandas()
        .sort_values("sample_id", ignore_index=True)
    )


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_written_to(folder: Path) -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame written to `folder` as Parquet within the context."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str, *args, **options) -> None:
        if path == str(folder):
            plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        yield plans


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_expected_columns(job_name: str, result: DataFrame) -> None:
    """Assert that the result has the recorded schema. Downstream tools rely on it, so it must not change by accident."""
    assert ", ".join(map(" ".join, result.dtypes)) == RESULT_COLUMNS[job_name]


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return ((points[:, None] - others[None]) ** 2).sum(axis=2)


def pairwise_silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    scores = []
    for distances, label in zip(squared_distances(points, points), labels):
        cluster_size, other_labels = (labels == label).sum(), set(labels) - {label}
        if cluster_size == 1 or not other_labels:
            scores.append(0.0)
            continue
        intra_dist = distances[labels == label].sum() / (cluster_size - 1)
        inter_dist = min(distances[labels == other].mean() for other in other_labels)
        scores.append(
            0.0
            if intra_dist == inter_dist
            else (inter_dist - intra_dist) / max(intra_dist, inter_dist)
        )
    return float(np.mean(scores))


def pairwise_auroc(labels: pd.Series, scores: pd.Series) -> float:
    tampered = scores[labels == 1].to_numpy()[:, None]
    normal = scores[labels == 0].to_numpy()
    return (tampered > normal).mean() + (tampered == normal).mean() / 2


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return table.cast(
        pa.schema((field.name, _normalize_type(field.type)) for field in table.schema)
    )


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_list(data_type):
        return pa.list_(_normalize_type(data_type.value_type))
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _sorted_rows(table: pa.Table) -> list[list]:
    column_order = sorted(
        range(table.num_columns),
        key=lambda index: "double" in str(table.schema.types[index]),
    )
    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in column_order]
    )


def _sort_key(value: object) -> str:
    if isinstance(value, list):
        return f"[{' '.join(map(_sort_key, value))}]"
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
