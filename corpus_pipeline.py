"""Build a tokenized training mix from raw documents: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but the last
preserve their input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from meterlens.llm.columns import (
    pack_columns,
    unpack_columns,
    text_or_empty,
    word_count,
)
from meterlens.llm.inputs import load_corpus_table, get_tokenizer_path
from meterlens.llm.mixing import round_robin_weights, plan_mix
from meterlens.llm.near_duplicates import drop_near_duplicates
from meterlens.llm.pieces import encode_texts, load_piece_model
from meterlens.llm.quality_rules import drop_rejected
from meterlens.llm.queries import PIECE_MODEL_FILE, SOURCE_WEIGHTS
from meterlens.llm.staging import scratch_tables, staged
from meterlens.llm.substrings import remove_duplicate_substrings


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts. Thresholds are calibrated per language on `labels`."""
    return drop_rejected(docs, load_corpus_table(spark, sf_dir, "labels"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster of documents sharing 80% of their 5-word shingles.

    Duplicate rows collapse to one. Rows with a null id or no words are never treated as near-duplicates.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping each in the document with the smallest id, and update `n_chars`.

    Documents that lose all their words are dropped. Rows with null or empty text, or a null id, are unchanged.
    """
    deduped_df = remove_duplicate_substrings(
        docs.select(pack_columns(docs, "text"), "doc_id", "text"), min_words=50
    )
    result_df = unpack_columns(
        deduped_df.filter("n_removed = 0 OR text != ''"),
        "text",
        n_chars=length("text").cast("bigint"),
    )
    return result_df.to(docs.schema.toNullable())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents (up to 3x) to match round-robin source weights of 1, 2 and 3.

    Rows are returned in schedule order, and repeated documents keep their id. A null source counts as its own
    source. Texts with no words are dropped.
    """
    return plan_mix(
        docs, word_count(text_or_empty()), round_robin_weights(*SOURCE_WEIGHTS)
    ).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its SentencePiece `ids` and `n_tokens`. Null or empty text encodes to just the EOS id."""
    encoded_df = encode_texts(
        docs, load_piece_model(get_tokenizer_path(PIECE_MODEL_FILE))
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint")).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage for the next stage to read."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark, "corpus_pipeline") as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return staged(final_stage(spark, docs, sf_dir))
