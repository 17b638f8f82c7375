import random

import numpy as np
import pytest

from meterlens.llm import hyperminhash, linking, queries, queries_sql
from meterlens.llm.batches import counts_to_offsets
from meterlens.llm.components import connected_components
from meterlens.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from meterlens.llm.staging import staged
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    brute_force_duplicate_classes,
    apply_random_edits,
    prose,
    run_corpus_sql,
    create_dataframe,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def shingles(text: str | None) -> set[tuple]:
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, min(len(tokens), 1)))
    }


def build_registers(hash_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(hashes) for hashes in hash_sets])
    return (
        hyperminhash.compute_registers(
            np.concatenate([np.sort(hashes) for hashes in hash_sets]),
            counts_to_offsets(sizes),
        ),
        sizes,
    )


def test_clusters_match_brute_force_with_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(linking, "CELL_NODES", 8)
    monkeypatch.setattr(linking, "TILE_NODES", 16)
    original = prose(150, 1)
    passage = prose(100, 2)
    long_text = prose(30_000, 3)
    unique_words = [f"w{i}" for i in range(22)]
    texts = (
        [apply_random_edits(original, 1 + seed % 6, seed) for seed in range(150)]
        + [passage] * 100
        + EDGE_CASE_TEXTS * 2
    )
    texts += [f"{passage} {prose(5 + seed % 30, seed)}" for seed in range(100)]
    texts += [
        " ".join(words(long_text)[start : start + 200]) for start in range(0, 400, 12)
    ]
    texts += [" ".join(unique_words), " ".join(unique_words[:19])]
    texts += [long_text, apply_random_edits(long_text, 50, 0).upper(), "ONE", "é", "É"]
    random.Random(0).shuffle(texts)
    docs = [
        *enumerate(texts),
        (None, original),
        (3, texts[3]),
        (900, "shared id"),
        (900, "other"),
        (901, "other"),
    ]

    rows = cluster_near_duplicates(create_dataframe(spark, docs), 3, 0.85).collect()
    classes = brute_force_duplicate_classes(docs, shingles, 85)
    expected = [
        (
            doc_id,
            len(shingles(text)),
            classes.get(doc_id),
            classes.get(doc_id) == doc_id,
        )
        for doc_id, text in docs
    ]
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)
    assert (
        classes[texts.index(" ".join(unique_words))]
        == classes[texts.index(" ".join(unique_words[:19]))]
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(200, 1)
    docs = [
        (5, text),
        (5, text),
        (7, apply_random_edits(text, 2, 0)),
        (8, apply_random_edits(text, 30, 0)),
    ]
    docs += [(9, None), (10, None), (None, text)]
    rows = drop_near_duplicates(
        with_conflicting_columns(create_dataframe(spark, docs))
    ).collect()
    assert sorted((row.doc_id for row in rows), key=str) == [10, 5, 8, 9, None]
    assert_extra_columns_preserved(rows)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(queries_sql.NEAR_DUPLICATES, sample_dir)
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize("max_task_edges", [0, 10_000])
def test_connected_components_on_chain_and_star_graphs(spark, max_task_edges):
    chain = random.Random(0).sample(range(20), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7000, 7000),
    ]
    components = connected_components(
        create_dataframe(spark, edges, "a bigint, b bigint"), staged, max_task_edges
    )
    assert dict(components.collect()) == dict.fromkeys(range(1, 20), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = int("00000011" + "0001" + "1000000001".ljust(52, "0"), 2)
    registers, _ = build_registers([np.array([min_hash, min_hash + 2**55], np.uint64)])
    assert (
        registers[0, 3] == (3 + 1) << 10 | 0b1000000001
        and np.count_nonzero(registers) == 1
    )


@pytest.mark.parametrize("size", [20, 400, 20_000])
def test_pairs_at_threshold_have_unbiased_estimates_and_no_false_negatives(size):
    estimates = []
    for seed in range(100):
        union = np.random.default_rng(seed).integers(2**64, size=size, dtype=np.uint64)
        registers, sizes = build_registers([union, union[: size * 85 // 100]])
        sketches = hyperminhash.serialise_sketches(registers, sizes)
        bands = hyperminhash.band_keys(registers, 7)
        assert (bands[0] == bands[1]).any() and hyperminhash.plausible_pairs(
            0.85, sketches
        )[0, 1] > 0
        estimates.append(hyperminhash.estimate_jaccard(sketches)[0][0, 1])
    assert (
        np.mean(estimates) == pytest.approx(0.85, abs=0.01)
        and hyperminhash.choose_band_width(0.85) == 7
    )


def test_collision_correction_matches_observed_collisions_for_disjoint_sets():
    registers, sizes = build_registers(
        list(
            np.random.default_rng(0).integers(2**64, size=(300, 3000), dtype=np.uint64)
        )
    )
    pairs = np.triu_indices(len(sizes), 1)
    collisions = (registers[:, None] == registers).sum(axis=2)[pairs]
    assert collisions.mean() == pytest.approx(
        hyperminhash.expected_collisions(sizes[:1], sizes[:1])[0], rel=0.1
    )
    assert (
        abs(
            hyperminhash.estimate_jaccard(
                hyperminhash.serialise_sketches(registers, sizes)
            )[0][pairs].mean()
        )
        < 2e-5
    )
