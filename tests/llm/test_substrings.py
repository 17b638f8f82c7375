import random

import numpy as np
import pyarrow as pa
import pytest

from meterlens.llm import queries, queries_sql
from meterlens.llm.batches import Words
from meterlens.llm.prefix_groups import plan_prefix_groups
from meterlens.llm.staging import staged
from meterlens.llm.substrings import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    apply_random_edits,
    prose,
    run_corpus_sql,
    create_dataframe,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, get_physical_plan


def brute_force_deduplicate(docs: list[tuple], length: int) -> list[tuple]:
    def get_ngrams(text):
        tokens = words(text)
        return [
            tuple(tokens[start : start + length])
            for start in range(len(tokens) - length + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: -doc[0]
    ):
        first_doc_ids |= dict.fromkeys(get_ngrams(text), doc_id)
    results = []
    for doc_id, text in docs:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        results.append(
            (
                doc_id,
                [word for i, word in enumerate(words(text)) if i not in removed],
                len(removed),
            )
        )
    return sorted(results, key=repr)


def assert_matches_brute_force(
    spark, docs: list[tuple], length: int, **options
) -> None:
    rows = remove_duplicate_substrings(
        create_dataframe(spark, docs), length, **options
    ).collect()
    actual = sorted(
        ((row.doc_id, words(row.text), row.n_removed) for row in rows), key=repr
    )
    assert actual == brute_force_deduplicate(docs, length)


@pytest.mark.parametrize(
    ("length", "group_size"), [(1, 64), (4, 64), (7, 2**21), (9, 300)]
)
def test_small_vocabulary_with_overlapping_repeats(spark, length, group_size):
    rng = random.Random(length)
    texts = [
        " ".join(rng.choices(["a", "ab", "a\x01"], [6, 3, 1], k=rng.randrange(60)))
        for _ in range(80)
    ]
    assert_matches_brute_force(
        spark,
        [(rng.randrange(-40, 40), text) for text in texts],
        length,
        group_size=group_size,
    )


@pytest.mark.parametrize("group_size", [2**10, 2**21])
def test_duplicates_shared_passage_and_edge_cases(spark, group_size):
    original = prose(120, 1)
    passage = prose(30, 2)
    long_text = prose(30_000, 3)
    texts = (
        [original] * 40
        + [apply_random_edits(original, 3, seed) for seed in range(40)]
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        f"{prose(seed % 9, seed)} {passage} {prose(20, seed % 50)}"
        for seed in range(400)
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 5, 0),
        "again " * 500,
        "again " * 20,
    ]
    random.Random(0).shuffle(texts)
    docs = [
        *enumerate(texts),
        (None, original),
        (0, texts[0]),
        (0, original),
        (9999, original),
        (9999, original),
    ]
    assert_matches_brute_force(spark, docs, 13, group_size=group_size)


def test_preserves_remaining_whitespace_and_extra_columns(spark):
    docs = create_dataframe(
        spark, [(1, "p q r"), (2, " a\tb\np  q r\nc  d "), (3, "x\np q r"), (4, None)]
    )
    rows = sorted(
        remove_duplicate_substrings(
            with_conflicting_columns(docs, "N_REMOVED"), 3
        ).collect()
    )
    assert [row.text for row in rows] == ["p q r", " a\tb\nc  d ", "x", None]
    assert [row.removed_spans for row in rows] == [[], [[2, 5]], [[1, 4]], []]
    assert [row.n_removed for row in rows] == [0, 3, 3, 0]
    assert_extra_columns_preserved(rows)


def test_frequent_prefixes_are_extended_until_groups_are_balanced(spark):
    texts = [
        " ".join(f"of the {word}" for word in words(prose(300, seed)))
        for seed in range(40)
    ]
    groups = plan_prefix_groups(
        create_dataframe(spark, enumerate(texts)),
        depth=13,
        group_size=2000,
        stage=staged,
    )
    tokenized = Words.of(pa.array(texts))
    group_ids, is_oversized = groups.route(
        tokenized.hashes(), tokenized.window_starts(13)
    )
    assert np.bincount(group_ids).max() < 2 * 2000 and not is_oversized.any()


def test_job_matches_sql_and_shuffles_texts_once(spark, sample_dir):
    expected = run_corpus_sql(queries_sql.REPEATED_PASSAGES, sample_dir)
    result = queries.repeated_passages(spark, sample_dir)
    assert_same_rows(result, expected)
    assert "ReusedExchange" in get_physical_plan(result)
