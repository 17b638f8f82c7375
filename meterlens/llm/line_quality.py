"""Document quality scoring with a linear-chain conditional random field (CRF) that labels each line good or bad."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from meterlens.learners.descent import minimise
from meterlens.llm.batches import (
    Words,
    to_blobs,
    to_struct_array,
    counts_to_offsets,
    combine_hashes,
    from_blobs,
    hash_strings,
    segment_ids,
    concat_ranges,
    run_offsets,
    sliced_udf,
    slice_by_size,
    window_hashes,
)
from meterlens.llm.columns import text_or_empty
from meterlens.llm.training import clean_labels, deterministic_sample, sigmoid

# The fraction of a line's bytes in each of these character classes is a feature.
_CHARACTER_CLASSES = (
    "#*$%&|<>",
    string.ascii_uppercase,
    string.digits,
    "!?",
    ".,;:",
    "\"'()+-/=@[\\]^_`{}~",
)
_N_FEATURES = 2 * (len(_CHARACTER_CLASSES) + 6)
_PASSAGE_LINES = 24
_WEIGHT_DECAY = 1e-5


class Lines(NamedTuple):
    """Features and lengths of the non-blank lines in a batch of texts. `bounds` holds each text's line offsets."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        line_lists = pc.split_pattern(texts, "\n")
        lines = pc.ascii_trim_whitespace(line_lists.flatten())
        has_words = pc.binary_length(lines).to_numpy() > 0
        lines = lines.filter(has_words)
        bounds = counts_to_offsets(has_words)[line_lists.offsets.to_numpy()]
        return cls(
            _extract_line_features(lines, bounds),
            pc.utf8_length(lines).to_numpy(),
            bounds,
        )


@dataclass(frozen=True)
class LineModel:
    """Linear-chain CRF over the lines of a text.

    `weights` has one row each for the previous, current and next line. `transitions[a, b]` is the score of
    label b following label a.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def of(cls, parameters: np.ndarray) -> "LineModel":
        return cls(
            parameters[5:].reshape(3, -1), parameters[4], parameters[:4].reshape(2, 2)
        )

    def marginals(
        self, context_features: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Run forward-backward on all sequences at once. Labels are binary, so each message is a single log-odds.

        Returns each line's probability of being good, the expected transition counts and the log partition function.
        """
        (bad_bad, bad_good), (good_bad, good_good) = self.transitions
        emissions = context_features @ self.weights.ravel() + self.bias
        forward = emissions.copy()
        backward = emissions.copy()
        longest_first = np.argsort(-np.diff(bounds))
        first_idx = bounds[:-1][longest_first]
        last_idx = bounds[1:][longest_first] - 1
        lengths = last_idx - first_idx + 1
        steps = np.arange(1, lengths.max(initial=0))
        for step, n_active in zip(steps, np.searchsorted(-lengths, -steps)):
            idx = first_idx[:n_active] + step
            log_odds = forward[idx - 1]
            forward[idx] += np.logaddexp(bad_good, log_odds + good_good) - np.logaddexp(
                bad_bad, log_odds + good_bad
            )
            idx = last_idx[:n_active] - step
            log_odds = backward[idx + 1]
            backward[idx] += np.logaddexp(
                good_bad, log_odds + good_good
            ) - np.logaddexp(bad_bad, log_odds + bad_good)

        non_final_idx = _indices_with_successor(bounds)
        alpha = forward[non_final_idx]
        beta = backward[non_final_idx + 1]
        pair_scores = (
            np.stack([np.zeros(len(non_final_idx)), beta, alpha, alpha + beta], axis=1)
            + self.transitions.ravel()
        )
        expected_transitions = np.exp(
            pair_scores - np.logaddexp.reduce(pair_scores, axis=1, keepdims=True)
        ).sum(axis=0)
        final_log_odds = forward[last_idx[lengths > 0]]
        log_partition = (
            np.logaddexp(bad_bad, alpha + good_bad).sum()
            + np.logaddexp(0, final_log_odds).sum()
        )
        return (
            sigmoid(forward + backward - emissions),
            expected_transitions,
            log_partition,
        )

    def score(self, texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        good_probs = self.marginals(
            add_neighbour_features(lines.features, lines.bounds), lines.bounds
        )[0]
        text_idx = segment_ids(lines.bounds)
        good_chars, total_chars = (
            np.bincount(text_idx, weight * lines.lengths, len(texts))
            for weight in (good_probs, 1)
        )
        return to_struct_array(
            score=np.minimum(good_chars / np.maximum(total_chars, 1), 1.0),
            line_scores=pa.ListArray.from_arrays(lines.bounds, good_probs),
        )


def train_line_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 8000
) -> LineModel:
    """Train the CRF on documents whose `quality` is 0 or 1, maximising the conditional likelihood with L-BFGS.

    Lines inherit their document's label. Documents are split into passages of up to 24 lines, which are
    concatenated in pairs so that the model also sees label transitions within a sequence. At most
    `max_training_rows` documents, and at most that many passages, are sampled by hash.
    Other label values are ignored, and the highest label is used if an id has several. With no valid labels,
    every line scores 0.5.
    """
    sampled_labels = deterministic_sample(
        clean_labels(labels, "quality").join(docs, "doc_id", "semi"), max_training_rows
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    passages = deterministic_sample(
        texts.mapInArrow(_split_into_passages, "label int, features binary"),
        max_training_rows,
    ).toArrow()
    features, bounds = from_blobs(passages["features"], np.float32)
    features = features.reshape(-1, _N_FEATURES).astype(float)
    bounds = bounds // _N_FEATURES
    is_good = passages["label"].to_numpy().repeat(np.diff(bounds))
    return fit_crf(features, is_good, np.append(bounds[:-1:2], bounds[-1]))


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add `line_scores`, each non-blank line's probability of being good, and `score`, their length-weighted mean.

    A null or empty text scores 0. Scores depend only on the text, so identical texts get identical scores.
    """
    result = sliced_udf(model.score, "score double, line_scores array<double>")(
        text_or_empty()
    )
    return docs.withColumns({"score": result.score, "line_scores": result.line_scores})


def fit_crf(features: np.ndarray, is_good: np.ndarray, bounds: np.ndarray) -> LineModel:
    context_features = add_neighbour_features(features, bounds)
    non_final_idx = _indices_with_successor(bounds)
    transition_counts = np.bincount(
        2 * is_good[non_final_idx] + is_good[non_final_idx + 1], minlength=4
    )
    observed = np.concatenate(
        [transition_counts, [is_good.sum()], is_good @ context_features]
    )
    n_lines = max(len(features), 1)

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        good_probs, expected_transitions, log_partition = LineModel.of(
            parameters
        ).marginals(context_features, bounds)
        expected = np.concatenate(
            [expected_transitions, [good_probs.sum()], good_probs @ context_features]
        )
        loss = (
            log_partition - observed @ parameters
        ) / n_lines + _WEIGHT_DECAY / 2 * parameters @ parameters
        return loss, (expected - observed) / n_lines + _WEIGHT_DECAY * parameters

    return LineModel.of(minimise(loss_and_gradient, np.zeros(len(observed))))


def add_neighbour_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Concatenate the features of the previous, current and next line, using edge padding at sequence boundaries."""
    prev_idx = np.arange(len(features))
    next_idx = np.arange(len(features))
    non_final_idx = _indices_with_successor(bounds)
    prev_idx[non_final_idx + 1], next_idx[non_final_idx] = (
        non_final_idx,
        non_final_idx + 1,
    )
    return np.hstack([features[prev_idx], features, features[next_idx]])


def _indices_with_successor(bounds: np.ndarray) -> np.ndarray:
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - 1, 0))


def _split_into_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(batch["text"]):
            lines = Lines.of(batch["text"][row_slice])
            text_idx = segment_ids(lines.bounds)
            starts = np.flatnonzero(
                (np.arange(len(text_idx)) - lines.bounds[text_idx]) % _PASSAGE_LINES
                == 0
            )
            features = to_blobs(
                lines.features.ravel(), np.append(starts, len(text_idx)) * _N_FEATURES
            )
            yield pa.record_batch(
                {
                    "label": batch["label"][row_slice].take(text_idx[starts]),
                    "features": features,
                }
            )


def _extract_line_features(lines: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Return features in [0, 1] for each line, followed by their square roots. Lines must not be blank."""
    if not len(lines):
        return np.empty((0, _N_FEATURES), np.float32)
    line_bytes, byte_bounds = from_blobs(lines, np.uint8)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_CHARACTER_CLASSES, 1):
        class_lookup[list(chars.encode())] = class_id
    byte_classes = class_lookup[line_bytes]
    n_bytes = np.diff(byte_bounds)
    classified_idx = np.flatnonzero(byte_classes)
    bins = (
        (byte_bounds.searchsorted(classified_idx, "right") - 1)
        * len(_CHARACTER_CLASSES)
        + byte_classes[classified_idx]
        - 1
    )
    class_counts = np.bincount(
        bins, minlength=len(lines) * len(_CHARACTER_CLASSES)
    ).reshape(len(lines), -1)

    words = Words.of(lines)
    text_idx = segment_ids(bounds).astype(np.uint64)
    word_hashes = combine_hashes(text_idx.repeat(words.counts), words.hashes())
    equals_next_word = np.append(word_hashes[1:] == word_hashes[:-1], False)
    is_duplicate_trigram = _is_duplicated(
        window_hashes(np.append(word_hashes, np.zeros(2, np.uint64)), 3)
    )
    features = np.column_stack(
        [
            class_counts / n_bytes[:, None],
            np.minimum(np.log1p(words.counts) / 8, 1),
            np.minimum(n_bytes / words.counts / 20, 1),
            np.add.reduceat(equals_next_word, words.bounds[:-1], dtype=np.int64)
            / words.counts,
            np.add.reduceat(is_duplicate_trigram, words.bounds[:-1], dtype=np.int64)
            / words.counts,
            _is_duplicated(combine_hashes(text_idx, hash_strings(lines))),
            np.isin(line_bytes[byte_bounds[1:] - 1], list(b".!?")),
        ]
    ).astype(np.float32)
    return np.hstack([features, np.sqrt(features)])


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    order = values.argsort()
    counts = np.diff(run_offsets(values[order]))
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[order] = (counts > 1).repeat(counts)
    return is_duplicate
