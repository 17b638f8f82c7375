import hashlib

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlens.llm import pieces, queries
from meterlens.llm.inputs import load_corpus_table, get_tokenizer_path
from meterlens.llm.token_counts import count_tokens, load_token_counter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    prose,
    create_dataframe,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aeinst  \n\t▁.=-'01Σ́ \x85",
    " " * 15,
    "the",
    "ing",
    "'s",
    "中",
    "<|endoftext|>",
    "</s>",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
)
DETERMINISTIC_SETTINGS = settings(
    database=None, derandomize=True, deadline=None, max_examples=300
)


@pytest.fixture(scope="module")
def model() -> pieces.PieceModel:
    return pieces.load_piece_model(get_tokenizer_path(queries.PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def counters() -> list:
    return [
        load_token_counter(get_tokenizer_path(queries.WORD_TOKENIZER_FILE), by_word)
        for by_word in (True, False)
    ]


@DETERMINISTIC_SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_backtracking_encoder_matches_sentencepiece(model, library, texts):
    ids = model.encode(pa.array(texts), add_end=True)
    assert ids.to_pylist() == [library.encode(text, add_eos=True) for text in texts]
    assert model.decode(ids).to_pylist() == [
        library.decode(sequence) for sequence in ids.to_pylist()
    ]
    assert model.backtrack(texts[0]) == model.merge(texts[0])


@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.one_of(
            st.integers(0, 300), st.integers(0, 31_999), st.sampled_from([1, 2, 28_705])
        ),
        max_size=12,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(model, library, ids):
    assert model.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids)
    ]


def test_encodes_and_decodes_dataframes(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(400_000, 0),
        "ab" * 20_000,
        " " * 1000,
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, [(None, text) for text in texts]), "ids"
    )
    rows = pieces.decode_ids(pieces.encode_texts(docs, model), model).collect()
    assert [row.ids for row in rows] == [
        library.encode(text or "", add_eos=True) for text in texts
    ]
    assert [row.decoded for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert_extra_columns_preserved(rows)
    invalid_df = create_dataframe(
        spark, [(None,), ([None, -1, 264, 99_999],)], "ids array<int>"
    )
    assert [row.decoded for row in pieces.decode_ids(invalid_df, model).collect()] == [
        "",
        "a",
    ]


def test_round_trip_job_digests_match_sentencepiece(spark, tiny_dir, library):
    def build_expected_row(row) -> tuple:
        ids = library.encode(row.text, add_eos=True)
        hash_inputs = " ".join(map(str, ids)), library.decode(ids)
        return (
            row.doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    docs = load_corpus_table(spark, tiny_dir, "documents").collect()
    assert sorted(queries.piece_round_trips(spark, tiny_dir).collect()) == sorted(
        map(build_expected_row, docs)
    )


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_per_word_count_matches_full_text_count(counters, text):
    per_word_count, full_text_count = (
        counter.count(pa.array([text])) for counter in counters
    )
    assert per_word_count == full_text_count


@pytest.mark.parametrize(
    ("name", "by_word"),
    [(queries.WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_counts_match_tokenizers_library(spark, tmp_path, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(50_000, 0),
        "a <|endoftext|>b",
        "x  y",
        "x y",
        "\tx\ny ",
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, enumerate(texts)), "n_tokens"
    )
    rows = sorted(
        count_tokens(
            docs, load_token_counter(get_tokenizer_path(name), by_word), str(tmp_path)
        ).collect()
    )
    encode = tokenizers.Tokenizer.from_file(get_tokenizer_path(name)).encode
    assert [row.n_tokens for row in rows] == [
        len(encode(text or "", add_special_tokens=False)) for text in texts
    ]
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert_extra_columns_preserved(rows)


def test_count_job_accepts_sentencepiece_model(spark, tmp_path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(50_000, 0),
        "x  y",
        "x y",
        "\tx\ny ",
    ]
    create_dataframe(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents")
    counts = queries.document_token_counts(
        spark, str(tmp_path), tokenizer=get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    assert [row.n_tokens for row in sorted(counts.collect())] == [
        len(library.encode(text or "")) for text in texts
    ]


def test_encodes_only_distinct_cache_misses_and_reuses_hits(spark, tmp_path):
    def get_token_counts(
        texts: list[str], cache_dir: str, name: str = queries.WORD_TOKENIZER_FILE
    ) -> list[int]:
        counter = load_token_counter(
            get_tokenizer_path(name), name == queries.WORD_TOKENIZER_FILE
        )
        return [
            row.n_tokens
            for row in sorted(
                count_tokens(
                    create_dataframe(spark, enumerate(texts)), counter, cache_dir
                ).collect()
            )
        ]

    assert get_token_counts(["a b", "a b", " a\nb"], f"{tmp_path}/first") == [2, 2, 2]
    modified_cache_df = spark.read.parquet(f"{tmp_path}/first").selectExpr(
        "digest", "n_tokens + 100 AS n_tokens", "tokenizer"
    )
    modified_cache_df.write.partitionBy("tokenizer").parquet(f"{tmp_path}/marked")
    assert get_token_counts(["a b", "c", "c"], f"{tmp_path}/marked") == [102, 1, 1]
    assert spark.read.parquet(f"{tmp_path}/marked").count() == 2
    assert get_token_counts(["a b"], f"{tmp_path}/marked", "byte_bpe_50k.json") == [2]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", queries.PIECE_MODEL_FILE])
def test_per_word_counting_rejects_tokenizer_with_whitespace_tokens(name):
    with pytest.raises(ValueError, match="White space"):
        load_token_counter(get_tokenizer_path(name), drops_white_space=True)
