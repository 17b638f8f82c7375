"""Shared storage utilities: scratch paths, checkpoints and completion markers."""

import atexit
import hashlib
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, which is accessible to all executors and survives executor loss.

    It must be configured on a cluster. A local session falls back to a temporary directory that is removed at exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="meterlens-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from `new_scratch_path` and delete it recursively on exit."""
    folder = new_scratch_path(spark, label)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, so that it is not recomputed on reuse or executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def resolve_output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the path for dataset `name`: under `output` if given, otherwise a new scratch path.

    A rerun overwrites only these named subdirectories, never `output` itself or its other contents.
    """
    return f"{output}/{name}" if output else new_scratch_path(spark, name)


def store_table(rows: DataFrame, name: str, output: str | None = None) -> DataFrame:
    """Write a Parquet table to the path from `resolve_output_path` and read it back."""
    spark = rows.sparkSession
    path = resolve_output_path(spark, output, name)
    rows.write.parquet(path, "overwrite")
    stored_df = spark.read.schema(rows.schema).parquet(path)
    if _log.isEnabledFor(logging.INFO):
        _log.info("Stored %d rows in %s", stored_df.count(), path)
    return stored_df


def write_once(
    spark: SparkSession, path: str, write_fn: Callable[[str], None], version: str = ""
) -> str:
    """Call `write_fn(path)` unless it has already completed for this `version`, and return the path.

    The completion marker is written last, so a partial write is never treated as complete.
    """
    marker_path = f"{path}/_COMPLETE{version}"
    if exists(spark, marker_path):
        _log.info("Reusing %s", path)
    else:
        write_fn(path)
        touch(spark, marker_path)
        _log.info("Stored %s", path)
    return path


def list_completed_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the versions that `write_once` has completed at `path`."""
    return list_name_suffixes(spark, path, "_COMPLETE")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically by renaming a temporary file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}.")


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def list_name_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """What follows `prefix` in the names of a folder's entries. Empty if there is no such folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, with the scheme and authority that Spark would use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a short hash of the path, size and modification time of every file under `path`."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    summary = str(
        files.agg(
            count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[:]
    )
    return hashlib.sha256(summary.encode()).hexdigest()[:16]


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path`, so that markers work on any storage Spark can write to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
