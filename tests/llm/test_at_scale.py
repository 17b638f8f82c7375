"""Test that operators return identical results on the large-data code paths and when shuffle output is lost."""

import pytest
from pyspark.sql.functions import col, format_string, length, lit

from meterlens.llm.inputs import get_tokenizer_path
from meterlens.llm.mixing import round_robin_weights, plan_mix
from meterlens.llm.near_duplicates import drop_near_duplicates
from meterlens.llm.quality_rules import evaluate_quality_rules
from meterlens.llm.queries import WORD_TOKENIZER_FILE
from meterlens.llm.spot_signatures import fingerprint_classes
from meterlens.llm.substrings import remove_duplicate_substrings
from meterlens.llm.token_counts import count_tokens, load_token_counter
from meterlens.llm.wrappers import extract_main_text
from meterlens.storage import new_scratch_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    prose,
    create_dataframe,
    with_conflicting_columns,
)
from tests.support import losing_shuffle_output


def page_texts(docs):
    html = format_string(
        "<div class=a>Front page</div><div class=b><p>%s<p>Thanks for reading</div>",
        "text",
    )
    return extract_main_text(docs.withColumns({"url": col("source"), "html": html}))


def rule_verdicts(docs):
    return evaluate_quality_rules(
        docs, docs.select("doc_id", lit(1).alias("quality")), strata=["source"]
    )


def repeated_passages(docs):
    return remove_duplicate_substrings(docs, min_words=13)


def source_mix(docs):
    return plan_mix(
        docs, length("text"), round_robin_weights(1, 2, 3), block_words=256
    ).usage()


def token_counts(docs):
    counter = load_token_counter(
        get_tokenizer_path(WORD_TOKENIZER_FILE), drops_white_space=True
    )
    return count_tokens(docs, counter, new_scratch_path(docs.sparkSession, "cache"))


OPERATORS = (
    page_texts,
    rule_verdicts,
    drop_near_duplicates,
    fingerprint_classes,
    repeated_passages,
    source_mix,
    token_counts,
)


@pytest.fixture(scope="module")
def skewed_docs(spark, tmp_path_factory: pytest.TempPathFactory):
    """Skewed corpus in which over a third of the rows are duplicates of one text and most rows share one source."""
    original = prose(150, -1001)
    passage = prose(20, -1002)
    texts = [prose(30, seed) + f" {passage}" * (seed % 3 == 0) for seed in range(300)]
    texts += (
        [original] * 260
        + [apply_random_edits(original, 1, seed) for seed in range(80)]
        + EDGE_CASE_TEXTS
    )
    rows = [
        (doc_id, text, ["hot", "hot", "hot", "cold", None][doc_id % 5])
        for doc_id, text in enumerate(texts)
    ]
    path = str(tmp_path_factory.mktemp("skewed") / "documents")
    with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id bigint, text string, source string")
    ).write.parquet(path)
    return spark.read.parquet(path)


def collect_sorted(df) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


@pytest.mark.parametrize("operator", OPERATORS)
def test_results_match_on_large_data_paths_with_shuffle_loss(
    spark, request, skewed_docs, operator
):
    expected = collect_sorted(operator(skewed_docs))
    request.getfixturevalue("as_if_large")
    with losing_shuffle_output(spark):
        assert collect_sorted(operator(skewed_docs)) == expected
