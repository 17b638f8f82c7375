import runpy
import sys
from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline
from meterlens.llm import queries
from meterlens.llm.inputs import SCHEMAS, get_tokenizer_path
from meterlens.llm.staging import staged
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    apply_random_edits,
    prose,
    create_dataframe,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory: pytest.TempPathFactory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in SCHEMAS.items():
        create_dataframe(spark, [], schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize("job", [*queries.JOBS, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_job_runs_from_command_line(spark, tiny_dir, tmp_path, monkeypatch, caplog):
    caplog.set_level("INFO", "meterlens")
    options = ["--cache", f"{tmp_path}/cache", "--save", f"{tmp_path}/counts"]
    monkeypatch.setattr(sys, "argv", ["", "document_token_counts", tiny_dir, *options])
    runpy.run_module("meterlens.llm", run_name="__main__")
    assert (
        0
        < spark.read.parquet(f"{tmp_path}/cache").count()
        < spark.read.parquet(f"{tmp_path}/counts").count()
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = prose(60, -1001)
    original = prose(300, -1002)
    texts = {n: prose(40, n) for n in range(300)}
    # These low-quality documents are deliberately corrupted for this test.
    texts |= {n: prose(40, n).replace(" ", "### ") for n in range(300, 320)} | {
        320: None
    }
    texts |= {400: original, 401: original, 402: apply_random_edits(original, 2, 0)}
    texts |= {
        500: f"{prose(80, 500)}\n{passage}",
        501: f"{prose(80, 501)}\n{passage}",
        502: passage,
    }
    rows = [
        (n, text, "en", "a" if n < 200 else "b", len(text or ""))
        for n, text in texts.items()
    ]
    create_dataframe(
        spark, [(n, int(n < 300), 0) for n in range(310)], SCHEMAS["labels"]
    ).write.parquet(f"{tmp_path}/labels")

    docs = create_dataframe(spark, rows, SCHEMAS["documents"])
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == create_dataframe(spark, [], SCHEMAS["documents"]).dtypes
        docs = staged(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    filtered, deduplicated, trimmed, mixed, encoded = results
    assert {row.doc_id for row in filtered} == texts.keys() - set(range(300, 321))
    assert {row.doc_id for row in filtered} - {row.doc_id for row in deduplicated} == {
        401,
        402,
    }
    expected_texts = {
        row.doc_id: row.text for row in deduplicated if row.doc_id != 502
    } | {501: prose(80, 501)}
    assert {row.doc_id: row.text for row in trimmed} == expected_texts and all(
        row.n_chars == len(row.text) for row in trimmed
    )
    words_per_source = Counter(row.source for row in mixed for _ in row.text.split())
    assert words_per_source["b"] / words_per_source["a"] == pytest.approx(
        2, abs=0.05
    ) and set(mixed) <= set(trimmed)
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    assert sorted(tokenizer.decode(row.ids) for row in encoded) == sorted(
        row.text for row in mixed
    )


@pytest.mark.parametrize(
    ("name", "n_rows"), list(zip(dict(corpus_pipeline.STAGES), [3, 8, 9, 6, 9]))
)
def test_stage_handles_edge_cases_and_extra_columns(spark, empty_corpus, name, n_rows):
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(9, prose(20_000, 0), None, None, 1)] * 2 + [
        (None, prose(99, 1), None, None, None)
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, rows, SCHEMAS["documents"]),
        "kept",
        "n_removed",
        "taken",
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, empty_corpus).collect()
    assert len(result) == n_rows and {
        (row.kept, row.n_removed, row.taken) for row in result
    } == {("extra",) * 3}
    assert_extra_columns_preserved(result)
