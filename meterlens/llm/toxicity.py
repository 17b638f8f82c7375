"""Toxicity classifier trained with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

Moderators confirm toxic documents but rarely label clean ones. Unlabelled text is a mixture of both
classes in a known proportion, the class prior. The negative-class risk is therefore the risk on unlabelled
text minus the prior-weighted risk on toxic text. A flexible model can push that estimate below zero by
overfitting, so the non-negative estimator takes a gradient ascent step on it whenever that happens.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, explode, lit, log

from meterlens.llm.batches import (
    Words,
    to_struct_array,
    unique_per_segment,
    hash_strings,
    isin_sorted,
    sliced_udf,
)
from meterlens.llm.columns import text_or_empty
from meterlens.llm.staging import scratch_tables, get_shuffle_partitions
from meterlens.llm.training import deterministic_sample, sigmoid

STEM_LENGTHS = (4, 5, 6)
MAX_TERMS = 2048

_FEATURES_SCHEMA = "array<struct<term int, strength float>>"
_MIN_DEVIANCE = 2.0
_MIN_LIFT = 2.0
_RATE_WORDS = 100
_MAX_RATE = 2.0
_TRAINING_STEPS = 400
_LEARNING_RATE = 2.0
_MOMENTUM = 0.9
_WEIGHT_DECAY = 3e-5


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over term frequencies, where terms are hashed words and word prefixes.

    Weights are non-negative, so harmless words never count as evidence against toxicity.
    """

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        rows, columns, values = _to_sparse_coo(_extract_features(self.terms, texts))
        return pa.array(
            sigmoid(
                np.bincount(rows, self.weights[columns] * values, len(texts))
                + self.bias
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 4000,
    max_unlabelled: int = 16_000,
) -> ToxicityModel:
    """Train with documents whose `doc_id` is in `confirmed` as positives and all of `docs` as unlabelled data.

    `prior` is the fraction of toxic documents in `docs`. Training uses at most `max_confirmed` positive and
    `max_unlabelled` unlabelled documents, sampled by hash, and the `MAX_TERMS` most discriminative terms.
    Ids are deduplicated and null ids are dropped. With no confirmed documents, the model always predicts the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The class prior must lie between 0 and 1, not {prior}.")
    spark = docs.sparkSession
    doc_ids = docs.select("doc_id").dropna().distinct()
    positives = deterministic_sample(
        doc_ids.join(confirmed, "doc_id", "semi").withColumn("is_toxic", lit(True)),
        max_confirmed,
    )
    sampled_ids = positives.union(
        deterministic_sample(doc_ids.withColumn("is_toxic", lit(False)), max_unlabelled)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_ids), "doc_id"
    )
    texts = texts.repartition(get_shuffle_partitions(spark), "doc_id").groupBy(
        "doc_id", "is_toxic"
    )

    with scratch_tables(spark, "toxicity") as stage:
        texts = stage(texts.agg(F.max("text").alias("text")))
        n_toxic, n_unlabelled = texts.agg(
            count_if("is_toxic"), count_if(~col("is_toxic"))
        ).first()
        if not n_toxic:
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), _logit(prior))
        terms = _select_discriminative_terms(texts, n_toxic, n_unlabelled)
        features = sliced_udf(partial(_extract_features, terms), _FEATURES_SCHEMA)(
            "text"
        ).alias("features")
        examples = texts.select("doc_id", "is_toxic", features).toArrow()
    examples = examples.sort_by([("doc_id", "ascending"), ("is_toxic", "ascending")])
    parameters = fit_non_negative_pu(
        examples["features"].combine_chunks(),
        examples["is_toxic"].to_numpy(),
        len(terms),
        prior,
    )
    return ToxicityModel(terms, *parameters)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the full text is toxic. Null or empty text gets the model's minimum score."""
    return docs.withColumn("score", sliced_udf(model.score, "double")(text_or_empty()))


def fit_non_negative_pu(
    features: pa.Array, is_toxic: np.ndarray, n_terms: int, prior: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative PU risk under logistic loss.

    Examples where `is_toxic` is false are treated as unlabelled. The iterates end up oscillating around the
    point where the negative-class risk is zero, so they are averaged over the second half of training.
    """
    rows, columns, values = _to_sparse_coo(features)
    positive_weights = prior * is_toxic / is_toxic.sum()
    negative_weights = ~is_toxic / max((~is_toxic).sum(), 1) - positive_weights
    parameters = np.append(np.zeros(n_terms), _logit(prior))
    velocity = np.zeros(n_terms + 1)
    history = []
    for _ in range(_TRAINING_STEPS):
        logits = (
            np.bincount(rows, parameters[columns] * values, len(is_toxic))
            + parameters[-1]
        )
        if negative_weights @ np.logaddexp(0, logits) >= 0:
            logit_grads = negative_weights * sigmoid(
                logits
            ) - positive_weights * sigmoid(-logits)
        else:
            logit_grads = -negative_weights * sigmoid(logits)
        gradient = (
            np.bincount(columns, logit_grads[rows] * values, n_terms)
            + _WEIGHT_DECAY * parameters[:-1]
        )
        velocity = _MOMENTUM * velocity - _LEARNING_RATE * np.append(
            gradient, logit_grads.sum()
        )
        parameters = parameters + velocity
        parameters[:-1] = np.maximum(parameters[:-1], 0)
        history.append(parameters)
    *weights, bias = np.mean(history[_TRAINING_STEPS // 2 :], axis=0)
    return np.array(weights), float(bias)


def _select_discriminative_terms(
    examples: DataFrame, n_toxic: int, n_unlabelled: int
) -> np.ndarray:
    """Select the terms most over-represented in toxic documents by Poisson deviance, and return them sorted by hash."""
    term = explode(sliced_udf(_extract_term_sets, "array<bigint>")("text")).alias(
        "term"
    )
    expected = (count_if(~col("is_toxic")) + 1) * (n_toxic / (n_unlabelled + 1))
    counts = examples.select("is_toxic", term).groupBy("term")
    counts = counts.agg(count_if("is_toxic").alias("seen"), expected.alias("expected"))
    observed = col("seen")
    expected = col("expected")
    deviance = observed * log(observed / expected) - observed + expected
    candidates = counts.filter(
        (observed >= _MIN_LIFT * expected) & (deviance >= _MIN_DEVIANCE)
    )
    return np.sort(
        candidates.orderBy(deviance.desc(), "term")
        .limit(MAX_TERMS)
        .toArrow()["term"]
        .to_numpy()
    )


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of term hashes with one row per distinct word, and the row index of each input word."""
    forms, codes = words.plain_forms()
    stems = (
        hash_strings(pc.utf8_slice_codeunits(forms, 0, length)) + np.uint64(length)
        for length in STEM_LENGTHS
    )
    return np.column_stack([hash_strings(forms), *stems]).view(np.int64), codes


def _extract_term_sets(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    terms, codes = _hash_terms(words)
    unique_terms, offsets = unique_per_segment(
        terms[codes].ravel(), words.bounds * terms.shape[1]
    )
    return pa.ListArray.from_arrays(offsets, unique_terms)


def _extract_features(wanted: np.ndarray, texts: pa.Array) -> pa.Array:
    """Return sparse features per text: each term's index in `wanted` and the square root of its frequency."""
    words = Words.of(texts)
    terms, codes = _hash_terms(words)
    word_indices, term_types = np.nonzero(
        isin_sorted(terms.ravel(), wanted).reshape(terms.shape)[codes]
    )
    packed_keys = (
        words.bounds.searchsorted(word_indices, "right") - 1
    ) << 32 | wanted.searchsorted(terms[codes[word_indices], term_types])
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    rows, columns = np.divmod(packed_keys, 2**32)
    rates = np.minimum(
        counts * _RATE_WORDS / (words.counts[rows] + _RATE_WORDS), _MAX_RATE
    )
    entries = to_struct_array(
        term=columns.astype(np.int32), strength=np.sqrt(rates).astype(np.float32)
    )
    return pa.ListArray.from_arrays(
        rows.searchsorted(np.arange(len(texts) + 1)), entries
    )


def _to_sparse_coo(features: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert feature lists to the row indices, column indices and values of a sparse COO matrix."""
    columns, values = (
        pc.struct_field(features.flatten(), name).to_numpy()
        for name in ("term", "strength")
    )
    return pc.list_parent_indices(features).to_numpy(), columns, values


def _logit(probability: float) -> float:
    probability = min(max(probability, 1e-6), 1 - 1e-6)
    return float(np.log(probability / (1 - probability)))
