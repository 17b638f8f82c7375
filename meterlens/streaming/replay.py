"""Replay a stored input table as a stream."""

import math

from pyspark.sql import DataFrame, SparkSession

from meterlens.scaling.tasks import MAX_SPLIT_BYTES
from meterlens.schemas import SCHEMAS
from meterlens.sources.tables import MONTH_COLUMN, find_table, read_table
from meterlens.storage import fingerprint_files, is_file, list_name_suffixes, write_once

# Each micro-batch rewrites the partitions it affects, so a backlog is cheapest to process in a few large batches.
N_BATCHES = 3


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    output: str,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Stream a table's files in approximately `n_batches` micro-batches.

    A directory is read in place, and a resumed stream picks up newly added files. A single-file table
    is first split into several files under `output/inbox`, because a micro-batch reads whole files.
    """
    path = find_table(spark, data_dir, name)
    version = fingerprint_files(spark, path) if is_file(spark, path) else None
    if list_name_suffixes(spark, f"{output}/inbox", "") not in ([], [version]):
        raise ValueError(
            f"{path} was replaced after the stream at {output} began. Use a new output."
        )
    if version:
        path = _split_into_files(
            read_table(spark, path, name), f"{output}/inbox/{version}", n_batches
        )
    n_files = len(read_table(spark, path, name).inputFiles())
    files_per_batch = math.ceil(n_files / n_batches) if n_files >= 2 * n_batches else 1
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path).drop(MONTH_COLUMN)


def _split_into_files(df: DataFrame, folder: str, n_files: int) -> str:
    def write_files(path: str) -> None:
        writer = df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_files))
        writer.option("parquet.block.size", MAX_SPLIT_BYTES).parquet(path, "overwrite")

    return write_once(df.sparkSession, folder, write_files)
