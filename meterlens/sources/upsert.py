"""Upserts into a partitioned Parquet table."""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, pmod, struct, when, xxhash64
from pyspark.sql.types import StructType

from meterlens.scaling.limits import METER_BUCKETS, setting, choose_partition_count
from meterlens.scaling.placement import (
    MAX_GROUPS_PER_TASK,
    TASK,
    repartition_by_plan,
    plan_tasks,
    target_rows_per_task,
)
from meterlens.scaling.tasks import allow_concurrent_writers, ensure_shuffle_partitions
from meterlens.storage import list_name_suffixes, read_text_file, write_note

# Takes the existing rows and the updates, and returns the rows that replace the existing ones.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UpsertTable:
    """A Parquet table in which each upsert rewrites only the affected partitions, once each.

    A partition holds one hash bucket of meters for one `period`. The bucket count is taken from the session's
    `spark.meterlens.meterBuckets` when the table is created. Partitions are double-buffered: each has two
    directories ("sides") under `<path>/rows`, and a batch writes to the inactive one. The batch commits atomically
    with a marker file in `<path>/applied` that records the active sides. Concurrent writers are not supported.

    A small partition is written as one file. A large one is merged and written by multiple tasks, based on its size.

    When merging with `merge_on`, set `key` to the merge key if it determines a row's meter and period. Rows are
    then merged by the task that writes them, which takes one shuffle instead of two.
    """

    spark: SparkSession
    path: str
    schema: StructType
    period: Column | None = None
    key: Sequence[str] = ()

    def read(self) -> DataFrame:
        return self._read(self._layout()["sides"])

    def applied_batches(self) -> list[str]:
        return [marker.partition("-")[2] for marker in self._marks()]

    def upsert(
        self,
        updates: DataFrame,
        merge_fn: MergeFunction,
        batch: int | str | None = None,
    ) -> None:
        """Overwrite the affected partitions with `merge_fn(existing, updates)`. Idempotent for a given `batch` ID.

        `updates` is read twice, so materialize it if it is expensive to compute.
        """
        batch = uuid.uuid4().hex if batch is None else str(batch)
        committed_batches = self.applied_batches()
        if batch in committed_batches:
            _log.info("%s already has batch %s", self.path, batch)
            return
        layout = self._layout()
        bucket = pmod(xxhash64("meter_id"), layout["n_buckets"])
        period = lit("all") if self.period is None else self.period
        partition_name = concat_ws("_", period, bucket)
        partition_hash = xxhash64(period, bucket)
        update_counts = (
            updates.groupBy(partition_name, partition_hash).count().collect()
        )
        affected_partitions = [name for name, _, _ in update_counts]
        _log.info(
            "Merging batch %s into %d partitions of %s",
            batch,
            len(affected_partitions),
            self.path,
        )
        sides = {
            name: layout["sides"][name]
            for name in affected_partitions
            if name in layout["sides"]
        }
        write_side = partition_name.isin(
            [name for name in sides if sides[name] == 0]
        ).cast("int")
        existing, columns = self._read(sides), [
            *self.schema.names,
            write_side.alias("side"),
            partition_name.alias("part"),
        ]
        row_counts = Counter(
            {hash_value: n_rows for _, hash_value, n_rows in update_counts}
        )
        if self.key:
            row_counts.update(
                dict(existing.groupBy(partition_hash).count().collect())
                if sides
                else {}
            )
            plan = plan_tasks(
                row_counts, target_rows_per_task(self.spark, row_counts.total())
            )
            existing, updates = (
                repartition_by_plan(df, partition_hash, self.key, plan)
                for df in (existing, updates)
            )
            with allow_concurrent_writers(self.spark, MAX_GROUPS_PER_TASK):
                self._write(merge_fn(existing, updates).select(*columns))
        else:
            n_rows = row_counts.total() + (existing.count() if sides else 0)
            with ensure_shuffle_partitions(
                self.spark, choose_partition_count(self.spark, n_rows)
            ):
                self._write(
                    merge_fn(existing, updates)
                    .select(*columns)
                    .hint("rebalance", "part")
                )
        created = set(affected_partitions).intersection(
            list_name_suffixes(self.spark, f"{self.path}/rows/side=0", "part=")
        )
        layout["sides"] |= dict.fromkeys(created, 0) | {
            name: 1 - sides[name] for name in sides
        }
        write_note(
            self.spark,
            f"{self.path}/applied/batch{len(committed_batches):09}-{batch}",
            json.dumps(layout),
        )

    def _marks(self) -> list[str]:
        return list_name_suffixes(self.spark, f"{self.path}/applied", "batch")

    def _layout(self) -> dict:
        if markers := self._marks():
            return json.loads(
                read_text_file(self.spark, f"{self.path}/applied/batch{markers[-1]}")
            )
        return {"n_buckets": setting(self.spark, METER_BUCKETS), "sides": {}}

    def _read(self, sides: Mapping[str, int]) -> DataFrame:
        partition_paths = (
            f"{self.path}/rows/side={side}/part={name}" for name, side in sides.items()
        )
        return self.spark.read.schema(self.schema).parquet(*partition_paths)

    def _write(self, df: DataFrame) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("side", "part").parquet(f"{self.path}/rows", "overwrite")


def merge_on(
    keys: Sequence[str],
    when_matched: Callable[[Column, Column], Column] = lambda old, new: new,
) -> MergeFunction:
    """Build a merge function with SQL `MERGE INTO` semantics. Both inputs must have at most one row per key.

    `when_matched` receives the non-key columns of the existing row and of the update as structs, and returns a
    struct of the same type. By default the update replaces the existing row.
    """
    old, new = col("old"), col("new")
    merged = (
        when(old.isNull(), new)
        .when(new.isNull(), old)
        .otherwise(when_matched(old, new))
    )

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        join_keys = [*keys, TASK] if TASK in updates.columns else list(keys)
        values = struct(*(name for name in updates.columns if name not in join_keys))
        old_df = existing.select(*join_keys, values.alias("old"))
        new_df = updates.select(*join_keys, values.alias("new"))
        return (
            old_df.join(new_df, join_keys, "full")
            .withColumn("merged", merged)
            .select(*keys, "merged.*")
        )

    return merge
