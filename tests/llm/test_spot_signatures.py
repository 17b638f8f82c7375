import string

import pytest
from pyspark.sql.functions import col

from meterlens.llm.spot_signatures import (
    ANCHOR_WORDS,
    fingerprint,
    fingerprint_classes,
    fingerprint_similarity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_duplicate_classes,
    apply_random_edits,
    prose,
    create_dataframe,
    with_conflicting_columns,
    words,
)


def plain_signatures(text: str | None) -> set[tuple]:
    tokens = [(word.strip(string.punctuation) or word).lower() for word in words(text)]
    has_anchors = any(word in ANCHOR_WORDS for word in tokens)
    starts = [
        i
        for i, word in enumerate(tokens)
        if word in ANCHOR_WORDS or i == 0 or not has_anchors
    ]
    return {
        (
            tokens[i],
            *[word for word in tokens[i + 1 : i + 40] if word not in ANCHOR_WORDS][:2],
        )
        for i in starts
    }


@pytest.mark.parametrize("threshold", [0.0, 0.5])
def test_similarity_matches_jaccard_of_signatures(spark, threshold):
    text = prose(300, 0)
    pairs = [
        (text, apply_random_edits(text, n_edits, 0)) for n_edits in (0, 5, 40, 200)
    ]
    pairs += [(text, text[:200]), (text, text.upper())]
    pairs += [
        (left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS
    ] + [(prose(50_000, 1), prose(40_000, 1))]
    similarity = fingerprint_similarity(
        fingerprint(col("a")), fingerprint(col("b")), threshold
    )
    signature_pairs = [
        (plain_signatures(left), plain_signatures(right)) for left, right in pairs
    ]
    expected = [len(a & b) / len(a | b) if a | b else 1 for a, b in signature_pairs]
    actual = [
        value
        for (value,) in create_dataframe(spark, pairs, "a string, b string")
        .select(similarity)
        .collect()
    ]
    assert actual == pytest.approx([value * (value >= threshold) for value in expected])


def test_fingerprint_ignores_menus_without_anchor_words(spark):
    article = f"{prose(100, 0)} last words"
    docs = create_dataframe(
        spark, [(1, article), (2, f"{article}\nHome | News | Contact")]
    )
    assert docs.select(fingerprint(col("text"))).distinct().count() == 1


def test_duplicate_classes_match_brute_force(spark):
    original = prose(200, 1)
    long_text_words = words(prose(400, 2))
    texts = (
        [apply_random_edits(original, seed % 14, seed) for seed in range(120)]
        + [original] * 60
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        " ".join(long_text_words[:length])
        for length in (20, 24, 60, 70, 85, 150, 180, 215, 400)
    ]
    docs = [*enumerate(texts), (0, texts[0]), (None, original)]
    rows = fingerprint_classes(
        with_conflicting_columns(create_dataframe(spark, docs))
    ).collect()
    classes = brute_force_duplicate_classes(docs, plain_signatures, 80)
    expected = [
        (doc_id, len(plain_signatures(text)), classes.get(doc_id))
        for doc_id, text in docs
    ]
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)
