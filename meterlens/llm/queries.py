"""Jobs that run the corpus operators on a directory of tables with production parameters."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    size,
)

from meterlens.functions.projection import with_projection_barrier
from meterlens.llm.columns import normalise_whitespace, text_or_empty, word_count
from meterlens.llm.inputs import load_corpus_table, get_tokenizer_path
from meterlens.llm.line_quality import score_quality, train_line_model
from meterlens.llm.mixing import round_robin_weights, plan_mix
from meterlens.llm.near_duplicates import cluster_near_duplicates
from meterlens.llm.pieces import load_piece_model, encode_and_decode
from meterlens.llm.quality_rules import evaluate_quality_rules
from meterlens.llm.spot_signatures import fingerprint_classes
from meterlens.llm.substrings import remove_duplicate_substrings
from meterlens.llm.token_counts import count_tokens, load_token_counter
from meterlens.llm.toxicity import score_toxicity, train_toxicity_model
from meterlens.llm.training import clean_labels, is_held_out
from meterlens.llm.wrappers import extract_main_text
from meterlens.storage import new_scratch_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)
CONTEXT_TOKENS = 2048


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences found in earlier documents; return word counts and a hash of the remaining text."""
    docs = remove_duplicate_substrings(_load_texts(spark, data_dir), min_words=13)
    docs = docs.select(
        "doc_id",
        "n_removed",
        with_projection_barrier(kept=normalise_whitespace(text_or_empty())),
    )
    n_spaces = octet_length("kept") - octet_length(replace("kept", lit(" ")))
    n_words = col("n_removed") + n_spaces + (col("kept") != "").cast("int")
    return docs.select(
        "doc_id",
        n_words.alias("n_words"),
        "n_removed",
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.85."""
    return cluster_near_duplicates(
        _load_texts(spark, data_dir), shingle_words=3, threshold=0.85
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(load_corpus_table(spark, data_dir, "pages"))
    return pages.withColumn("n_chars", length("text").cast("bigint"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the quality rules calibrated for its language."""
    docs = load_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    results = evaluate_quality_rules(docs, load_corpus_table(spark, data_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = array_join("failed_rules", " ").alias("failed_rules")
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules, "guarantee"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its fraction of good-quality text. Held-out labels are excluded from training."""
    docs = _load_texts(spark, data_dir)
    labels = load_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return _select_predictions(
        score_quality(docs, train_line_model(docs, labels)), cutoff=0.3
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its token ids and decoded text."""
    model = load_piece_model(model_file or get_tokenizer_path(PIECE_MODEL_FILE))
    return encode_and_decode(_load_texts(spark, data_dir), model).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix with round-robin source weights 1, 2 and 3."""
    docs = load_corpus_table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    usage = plan_mix(sizes, col("size"), round_robin_weights(*SOURCE_WEIGHTS)).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Negative labels are only used to estimate the class prior."""
    docs = _load_texts(spark, data_dir)
    labels = clean_labels(
        load_corpus_table(spark, data_dir, "labels").filter(~is_held_out()), "toxic"
    )
    prior = labels.agg(avg("label")).first()[0] or 0.0
    model = train_toxicity_model(
        docs.filter(~is_held_out()), labels.filter("label = 1"), prior
    )
    return _select_predictions(score_toxicity(docs, model), cutoff=0.5)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    cache: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length.

    `cache` is a directory and defaults to a new one. `tokenizer` is the path to a `.json` or `.model` file.
    """
    path = tokenizer or get_tokenizer_path(WORD_TOKENIZER_FILE)
    counter = load_token_counter(
        path, drops_white_space=os.path.basename(path) == WORD_TOKENIZER_FILE
    )
    counts = count_tokens(
        _load_texts(spark, data_dir),
        counter,
        cache or new_scratch_path(spark, "token_cache"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with nearly identical spot signatures."""
    return fingerprint_classes(_load_texts(spark, data_dir))


JOBS = (
    page_texts,
    rule_verdicts,
    quality_scores,
    toxicity_scores,
    near_duplicates,
    repeated_passages,
    similar_fingerprints,
    source_mix,
    piece_round_trips,
    document_token_counts,
)


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(scored: DataFrame, cutoff: float) -> DataFrame:
    predicted = (col("score") >= cutoff).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
