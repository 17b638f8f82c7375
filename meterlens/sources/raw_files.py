"""Readers and writers for the two raw meter reading formats.

*Coded files* are named `File*.txt` and contain space-separated lines of meter id, slot code and power.
*Meter files* are named `<year>/Apt*.csv` and contain lines of time and power for one meter.

Characters that shared file systems do not allow in file names are percent-encoded as `%XX`.
"""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    replace,
    spark_partition_id,
    substring_index,
    when,
)

from meterlens.functions.text import (
    CODED_FILE_GLOB,
    METER_FILE_GLOB,
    YEARS,
    quote_csv_field,
    percent_decode,
)
from meterlens.storage import qualify_path

_NULL_MARKER = "NA"


def read_coded_files(spark: SparkSession, directories: Sequence[str]) -> DataFrame:
    """Read all coded files. Malformed fields become null, and `raw_line` then holds the corrupt record."""
    lines_df = spark.read.csv(
        list(directories),
        schema="meter_id bigint, slot_code int, power double, raw_line string",
        sep=" ",
        nullValue=_NULL_MARKER,
        columnNameOfCorruptRecord="raw_line",
        pathGlobFilter=CODED_FILE_GLOB,
    )
    return lines_df.withColumn("file_name", _path_suffix(1))


def read_meter_files(
    spark: SparkSession, directories: Sequence[str], years: Sequence[int] = YEARS
) -> DataFrame:
    """Read all meter files in the year subdirectories of `directories`, adding each row's source `file_path`."""
    lines_df = spark.read.csv(
        [f"{directory}/{{{','.join(map(str, years))}}}" for directory in directories],
        schema="time_text string, power double",
        pathGlobFilter=METER_FILE_GLOB,
    )
    return lines_df.select(_path_suffix(2).alias("file_path"), "time_text", "power")


def write_coded_files(df: DataFrame, root: str) -> list[str]:
    """Write archived rows back to coded files and return the output directories."""
    fields = (
        coalesce(col(name).cast("string"), lit(_NULL_MARKER))
        for name in ("meter_id", "slot_code", "power")
    )
    return write_lines(df, "file_name", concat_ws(" ", *fields), root)


def write_meter_files(df: DataFrame, root: str) -> list[str]:
    """Write archived rows back to meter files and return the directories that contain the year subdirectories."""
    line = concat_ws(
        ",",
        quote_csv_field(col("time_text")),
        coalesce(col("power").cast("string"), lit("")),
    )
    escaped_line = replace(replace(line, lit("\n"), lit(r"\n")), lit("\r"), lit(r"\r"))
    return write_lines(df, "file_path", escaped_line, root, list(map(str, YEARS)))


def write_lines(
    df: DataFrame, name: str, line: Column, root: str, subdirs: Sequence[str] = ()
) -> list[str]:
    """Write each row's `line` to the file given in the `name` column, which Spark's built-in writers cannot do.

    Range partitioning keeps small files whole and splits large ones across tasks. Each task attempt writes
    to its own directory and returns it on success, so the output of failed attempts is never read.
    """
    root_uri = qualify_path(df.sparkSession, root).replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        attempt_dir = uuid.uuid4().hex
        for subdir in ("", *subdirs):
            file_system.create_dir(posixpath.join(base_path, attempt_dir, subdir))
        for path, chunks in groupby(_iter_text_by_file(batches), key=itemgetter(0)):
            target_path = posixpath.join(
                base_path,
                attempt_dir,
                *map(_safe_file_name, path.split("/") if subdirs else [path]),
            )
            file_system.create_dir(posixpath.dirname(target_path))
            with file_system.open_output_stream(target_path, compression=None) as file:
                for _, text in chunks:
                    file.write(text)
                    file.write(b"\n")
        yield pa.record_batch({"folder": [attempt_dir]})

    # Use the input partition id as a tiebreaker, so that even duplicate rows are spread across tasks.
    partitioned_df = df.withColumn("_source", spark_partition_id()).repartitionByRange(
        name, "_source"
    )
    lines_df = partitioned_df.sortWithinPartitions(name).select(
        col(name).alias("path"), line.alias("line")
    )
    output_dirs_df = lines_df.mapInArrow(write_partition, "folder string")
    return [f"{root}/{attempt_dir}" for (attempt_dir,) in output_dirs_df.collect()]


def _path_suffix(n_segments: int) -> Column:
    suffix = substring_index("_metadata.file_path", "/", -n_segments)
    # Decode twice: Spark reports the path as a URI, which percent-encodes the on-disk name a second time.
    return when(suffix.contains("%"), percent_decode(percent_decode(suffix))).otherwise(
        suffix
    )


def _iter_text_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        lines = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["line"])
        for path, text in zip(
            runs.values, pc.binary_join(lines, pa.scalar("\n", batch["line"].type))
        ):
            yield path.as_py(), text.as_buffer()


def _safe_file_name(name: str) -> str:
    """Percent-encode a file name to prevent path traversal."""
    return quote(name, safe=" (),") if name.strip(".") else "%2E" * len(name) or "%2F"
