"""Size-aware partitioning that assigns each group to as few tasks as its size allows."""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod

from meterlens.scaling.limits import choose_partition_count

TASK = "_task"
MAX_GROUPS_PER_TASK = 8

# Splitting below this row count would only produce small tasks and small files.
_MIN_ROWS_TO_SPLIT = 50_000

_PLAN_SCHEMA = pa.schema(
    {"_group": pa.int64(), "_first": pa.int32(), "_pieces": pa.int32()}
)


def target_rows_per_task(spark: SparkSession, n_rows: int) -> int:
    """Return the target rows for a task that joins and writes: half the default, to leave memory for open files."""
    default_rows = math.ceil(n_rows / choose_partition_count(spark, n_rows))
    return min(default_rows, max(default_rows // 2, _MIN_ROWS_TO_SPLIT))


def plan_tasks(group_sizes: Mapping[int, int], rows_per_task: int) -> dict[int, range]:
    """Bin-pack groups into tasks by row count. Large groups span several tasks, and small groups share one."""
    plan, tasks, remaining_capacity = {}, range(0), 0
    for group in sorted(group_sizes, key=group_sizes.get, reverse=True):
        load = max(group_sizes[group], rows_per_task / MAX_GROUPS_PER_TASK)
        if load > remaining_capacity:
            n_splits = math.ceil(
                group_sizes[group] / max(rows_per_task, _MIN_ROWS_TO_SPLIT)
            )
            tasks = range(tasks.stop, tasks.stop + n_splits)
            remaining_capacity = rows_per_task
        plan[group] = tasks
        remaining_capacity -= load
    return plan


def repartition_by_plan(
    df: DataFrame, group: Column, keys: Sequence[str], plan: Mapping[int, range]
) -> DataFrame:
    """Shuffle each row to one of its group's tasks by hashing `keys`, and record the task id in the `TASK` column.

    Two tables repartitioned the same way are co-partitioned, so joining on `keys` and `TASK` needs no further shuffle.
    Only the plan, which has one row per group, is broadcast.
    """
    plan_rows = [
        {"_group": group_id, "_first": tasks.start, "_pieces": len(tasks)}
        for group_id, tasks in plan.items()
    ]
    plan_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(plan_rows, _PLAN_SCHEMA)
    )
    task_id = col("_first") + pmod(F.hash(*keys), col("_pieces"))
    assigned_df = df.join(broadcast(plan_df), group == col("_group"), "left").select(
        *df.columns, task_id.alias(TASK)
    )
    # Use at least two partitions, since Spark may reshuffle a single partition for a join.
    n_tasks = max([2, *(tasks.stop for tasks in plan.values())])
    return assigned_df.repartitionById(n_tasks, TASK)
