import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from meterlens.llm.mixing import round_robin_weights, golden_stride, plan_mix
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_dataframe,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_pandas, get_physical_plan

DOCS_SCHEMA = "doc_id bigint, source string, n bigint"
BLOCK_WORDS = 50


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = (
        ["Z"] * 600 + ["a"] * 5 + ["b"] * 200 + ["c"] * 45 + ["é"] * 150 + [None] * 20
    )
    rows = [
        (doc_id, source, rng.randrange(60)) for doc_id, source in enumerate(sources)
    ]
    return create_dataframe(
        spark,
        [*rows, rows[0], (None, "b", 9000), (-1, "empty", 0), (-2, "a", None)],
        DOCS_SCHEMA,
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(
        docs, col("n"), round_robin_weights(1, 2, 3), block_words=BLOCK_WORDS
    )


def reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: 1 + index % 3 for index, source in enumerate(sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sources if s not in capped
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in sources
            if s not in capped and weights[s] * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, weights[source] * scale)
                for source in sources
            }
        capped |= newly_capped


def test_sources_meet_targets_and_repeat_documents_evenly(docs, mix):
    rows = mix.usage().collect()
    assert len(rows) == docs.count()
    for source, target in reference_targets(
        {row.source: row.source_size for row in rows}
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].source_size == sum(
            row.n or 0 for row in source_rows
        ) and source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(row.taken <= 3 * (row.n or 0) for row in source_rows)
        repeats = [row.taken / row.n for row in source_rows if row.n] or [0]
        assert max(repeats) - min(repeats) <= 1


def test_schedule_has_equal_blocks_and_interleaves_sources_proportionally(mix):
    chunks = to_sorted_pandas(
        mix.schedule.join(mix.rows.select("row_id", "key"), "row_id"), "slot", "offset"
    )
    slots = chunks.groupby("slot").agg(
        key=("key", "first"), n_keys=("key", "nunique"), n_words=("n_words", "sum")
    )
    assert slots.index.tolist() == list(range(len(slots))) and (slots.n_keys == 1).all()
    assert (
        chunks.groupby("slot").n_words.cumsum() - chunks.n_words == chunks.offset
    ).all()
    for key, source_slots in slots.groupby("key"):
        assert (source_slots.n_words[:-1] == BLOCK_WORDS).all()
        source_mask = (slots.key == key).to_numpy()
        assert np.abs((source_mask - source_mask.mean()).cumsum()).max() < 4


def test_mix_is_independent_of_partitioning(docs, mix, as_if_large):
    repartitioned_mix = plan_mix(
        docs.repartition(7),
        col("n"),
        round_robin_weights(1, 2, 3),
        block_words=BLOCK_WORDS,
    )
    assert "Python" not in get_physical_plan(repartitioned_mix.usage())
    assert_same_rows(repartitioned_mix.usage(), mix.usage())
    assert repartitioned_mix.documents().collect() == mix.documents().collect()


def test_whole_documents_are_upsampled_or_dropped(spark):
    docs = create_dataframe(
        spark,
        [(n, "big", 10) for n in range(9)] + [(9, "small", 10), (10, "unwanted", 20)],
        DOCS_SCHEMA,
    )
    weight = when(col("source") != "unwanted", 1)
    rows = (
        plan_mix(with_conflicting_columns(docs), col("n"), weight, block_words=10)
        .documents()
        .collect()
    )
    assert sorted(row.doc_id for row in rows) == [*range(9), 9, 9, 9]
    assert_extra_columns_preserved(rows)


@pytest.mark.parametrize("n_slots", [1, 2, 6, 30_030, 2**16])
def test_golden_stride_visits_every_slot(n_slots):
    assert (
        len(np.unique(np.arange(n_slots) * golden_stride(n_slots) % n_slots)) == n_slots
    )
