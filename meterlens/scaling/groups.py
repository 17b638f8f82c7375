"""Skew-tolerant grouped computations, such as training one model per meter."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, pmod, struct, to_json, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlens.scaling.arrays import ColumnData
from meterlens.scaling.limits import split_by_group_size, choose_partition_count
from meterlens.storage import materialize

# Column holding an oversized group's keys, serialized as a single non-null string.
GROUP = "group_key"
# Number of oversized groups processed per batch. Limits in-flight model parameters to about 10 MB.
GROUPS_AT_ONCE = 1000

Transform = Callable[[DataFrame], DataFrame]
GroupFunction = Callable[[pa.Table], ColumnData]
GroupBatchFunction = Callable[[list[pa.Table]], Iterable[ColumnData]]


@dataclass(frozen=True)
class Groups:
    """Grouped data, split by group size.

    `ordinary` holds the groups that fit in one task, each as contiguous rows of a single partition. Every
    operation preserves this layout, so chained operations need only the initial shuffle. `oversized` holds
    the remaining groups, or is None if there are none.
    """

    keys: tuple[str, ...]
    ordinary: DataFrame
    oversized: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Groups":
        """Group by `keys` and split by group size. For a stored table, the size check scans only the key columns."""
        ordinary_df, oversized_df, n_rows = split_by_group_size(df, keys)
        # Training costs far more per byte than adaptive query execution assumes, so fix the partition count.
        partitioned_df = ordinary_df.repartition(
            choose_partition_count(df.sparkSession, n_rows), *keys
        )
        return cls(
            tuple(keys), partitioned_df.sortWithinPartitions(*keys), oversized_df
        )

    @classmethod
    def of_bounded(cls, df: DataFrame, keys: Sequence[str]) -> "Groups":
        """Group by `keys` without a size check. Every group must be known to fit in one task."""
        partitioned_df = df.repartition(
            choose_partition_count(df.sparkSession, 0), *keys
        )
        return cls(tuple(keys), partitioned_df.sortWithinPartitions(*keys), None)

    def transform(self, func: Transform) -> "Groups":
        """Apply a narrow transformation, such as a filter, projection or explode. It must not shuffle or sort."""
        return Groups(
            self.keys,
            func(self.ordinary),
            None if self.oversized is None else func(self.oversized),
        )

    def select(self, *columns: str) -> "Groups":
        """Select the keys and `columns`. Spark cannot prune the input columns of a Python function on its own."""
        return self.transform(lambda df: df.select(*self.keys, *columns))

    def apply(
        self,
        local_fn: GroupFunction,
        distributed_fn: Transform,
        result_schema: StructType | str,
    ) -> DataFrame:
        """Compute the `result_schema` columns per group and add the keys. Both functions must give the same result.

        `local_fn` receives one ordinary group as an Arrow table. `distributed_fn` receives the oversized groups
        as one DataFrame, identified by the `GROUP` column, and must include that column in its output.
        """
        return self.apply_to_bundles(
            lambda groups: map(local_fn, groups), distributed_fn, result_schema
        )

    def apply_to_bundles(
        self,
        local_fn: GroupBatchFunction,
        distributed_fn: Transform | None,
        result_schema: StructType | str,
    ) -> DataFrame:
        """Like `apply`, but `local_fn` receives a batch of groups and returns one result per group."""
        return self._apply(local_fn, distributed_fn, result_schema).rows()

    def subdivide(
        self,
        local_fn: GroupFunction,
        distributed_fn: Transform,
        result_schema: StructType | str,
        extra_keys: Sequence[str],
    ) -> "Groups":
        """Run `apply`, then group further by `extra_keys`. Subgroups of oversized groups get a new size check."""
        keys = (*self.keys, *extra_keys)
        labelled = self._apply(
            lambda groups: map(local_fn, groups),
            distributed_fn,
            result_schema,
            order=keys,
        )
        if labelled.oversized is None:
            return Groups(keys, labelled.ordinary, None)
        subgroups = Groups.of(materialize(labelled.oversized), keys)
        return Groups(
            keys, labelled.ordinary.unionByName(subgroups.ordinary), subgroups.oversized
        )

    def rows(self) -> DataFrame:
        """Return the union of the ordinary and oversized groups."""
        return (
            self.ordinary
            if self.oversized is None
            else self.ordinary.unionByName(self.oversized)
        )

    def _apply(
        self,
        local_fn: GroupBatchFunction,
        distributed_fn: Transform,
        result_schema: StructType | str,
        order: Sequence[str] = (),
    ) -> "Groups":
        result_schema = (
            StructType.fromDDL(result_schema)
            if isinstance(result_schema, str)
            else result_schema
        ).toNullable()
        keys = list(self.keys)
        arrow_schema = to_arrow_schema(result_schema)
        schema = StructType(
            [*self.ordinary.select(keys).schema.toNullable(), *result_schema]
        )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for groups in iter_complete_groups(batches, keys):
                results = [
                    pa.table(result, arrow_schema) for result in local_fn(groups)
                ]
                group_indices = np.arange(len(groups)).repeat(
                    [len(result) for result in results]
                )
                key_values = pa.concat_tables(
                    group.select(keys).slice(0, 1) for group in groups
                ).take(group_indices)
                table = pa.table(
                    [*key_values.columns, *pa.concat_tables(results).columns],
                    schema.names,
                )
                table = (
                    table.sort_by([(name, "ascending") for name in order])
                    if order
                    else table.combine_chunks()
                )
                yield from table.to_batches()

        oversized_df = (
            None
            if self.oversized is None
            else _apply_distributed(self.oversized, keys, distributed_fn, schema)
        )
        return Groups(
            self.keys, self.ordinary.mapInArrow(process_partition, schema), oversized_df
        )


def iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[list[pa.Table]]:
    """Yield lists of complete groups from a partition. A batch's last group is buffered, as it may span batches."""
    pending = []
    for batch in batches:
        table = pa.concat_tables([*pending, pa.table(batch)])
        group_ends = np.unique(
            np.concatenate(
                [
                    pc.run_end_encode(table[key].combine_chunks()).run_ends
                    for key in keys
                ]
            )
        )
        groups = [
            table.slice(start, end - start) for start, end in pairwise([0, *group_ends])
        ]
        complete, pending = groups[:-1], groups[-1:]
        if complete:
            yield complete
    if pending:
        yield pending


def _apply_distributed(
    df: DataFrame, keys: Sequence[str], job: Transform, schema: StructType
) -> DataFrame:
    df = materialize(df.withColumn(GROUP, to_json(struct(*keys))))
    n_batches = max(math.ceil(df.select(GROUP).distinct().count() / GROUPS_AT_ONCE), 1)
    batch_dfs = (
        job(df.where(pmod(xxhash64(GROUP), n_batches) == batch_id))
        for batch_id in range(n_batches)
    )
    key_values = from_json(GROUP, df.select(*keys).schema)
    result_df = reduce(lambda left, right: left.unionByName(right), batch_dfs)
    result_df = result_df.withColumns({key: key_values[key] for key in keys})
    return result_df.select(*(col(field.name).cast(field.dataType) for field in schema))
