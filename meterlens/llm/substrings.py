"""Substring deduplication using a word-level suffix tree partitioned by prefix.

`prefix_groups` splits the tree into subtrees that each fit in one task. Each subtree is built in two phases:

1. Down to the minimum repeat length, paths are represented by their hashes, so each suffix adds about ten bytes
   to the shuffle. This phase finds the suffixes that reach an internal node at that depth, and which of those
   nodes are left-diverse, i.e. preceded by different words. Maximal repeats only occur below such nodes.
2. The actual words of those suffixes are fetched and sorted, and the subtree is traversed bottom-up. Every
   internal node is a repeat: the earliest document below it keeps the words, and they are removed from the others.

A leaf's label ends with the last window before the next leaf of the same text, which covers the rest. The total
label size is therefore only slightly larger than the repeated text. Only the second phase removes words, so a
hash collision never causes a false removal.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    when,
    xxhash64,
)

from meterlens.functions.projection import with_projection_barrier
from meterlens.llm.batches import (
    Words,
    to_blobs,
    combine_hashes,
    from_blobs,
    segment_ids,
    run_offsets,
    slice_by_size,
    window_hashes,
)
from meterlens.llm.columns import pack_columns, unpack_columns, text_or_empty
from meterlens.llm.prefix_groups import PrefixGroups, plan_prefix_groups
from meterlens.llm.staging import scratch_tables, staged

# Suffix states assigned in the first phase. Zero means that no other suffix shares the node.
_SHARED, _LEFT_DIVERSE, _CROWDED = 1, 2, 3
_N_STATES = 4

_SUFFIX_SCHEMA = (
    "group int, block bigint, places binary, marks binary, directory binary"
)
_MATCH_SCHEMA = "block bigint, places binary, directory binary"
_SPAN_SCHEMA = "key bigint, spans array<array<int>>"
_LEAF_SCHEMA = f"group int, label binary, doc_id bigint, {_SPAN_SCHEMA}"
_SPAN_LIST_TYPE = pa.list_(pa.list_(pa.int32()))
_SPAN_TYPES = {"key": pa.int64(), "spans": _SPAN_LIST_TYPE}
_ROWS_PER_BATCH = 4096
_WORD_AND_WHITESPACE_PATTERN = re.compile(rb"\S+\s*")

Span = tuple[int, int]
TextSpans = tuple[int, list[Span]]


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 50, group_size: int = 2**21
) -> DataFrame:
    """Remove from `text` every sequence of at least `min_words` words also in a document with a smaller `doc_id`.

    Returns every row with the deduplicated `text`, the word count `n_removed`, and `removed_spans` as zero-based,
    end-exclusive word ranges. Whitespace in the remaining text is preserved. `group_size` is the number of
    suffixes a task holds in memory at a time, at about 60 bytes each.

    Duplicates are detected on the original input. Repeats within a document or between rows with the same id are
    kept. Rows with a null id are neither modified nor matched against. Null and short texts are returned unchanged.
    """
    key = xxhash64("doc_id", text_or_empty()).alias("key")
    texts = docs.filter(col("doc_id").isNotNull()).select(
        key, text_or_empty().alias("text")
    )
    with scratch_tables(docs.sparkSession, "suffix_tree") as stage:
        groups = plan_prefix_groups(texts, min_words, group_size, stage)
        # Sort so that texts fall into the same blocks if a task is retried.
        sorted_texts = texts.sortWithinPartitions("key")
        suffixes = sorted_texts.mapInArrow(
            partial(_hash_suffixes, groups, 2 * group_size), _SUFFIX_SCHEMA
        )
        by_group = suffixes.repartitionById(groups.n_groups, "group").groupBy("group")
        matches = by_group.applyInArrow(_find_shared_suffixes, _MATCH_SCHEMA)
        leaf_spans = matches.groupBy("block").applyInArrow(
            lambda block: _compute_leaf_spans(block, min_words), _SPAN_SCHEMA
        )
        leaf_spans = staged(leaf_spans.distinct())

    def join_spans(spans: DataFrame, how: str) -> DataFrame:
        """Join spans to full rows so both joins reuse one shuffle. Spark's array size estimate rules out a broadcast."""
        joined = docs.select(pack_columns(docs), key).join(
            spans.hint("merge"), "key", how
        )
        return joined.select("key", "spans", with_projection_barrier(row=col("row")))

    doc_id = col("row.doc_id").cast("bigint").alias("doc_id")
    text = col("row.text").alias("text")
    leaves = join_spans(leaf_spans, "inner").select("key", doc_id, text, "spans")
    leaves = leaves.mapInArrow(partial(_label_leaves, groups), _LEAF_SCHEMA)
    subtrees = leaves.repartitionById(groups.n_groups, "group").sortWithinPartitions(
        "label"
    )
    duplicate_spans = subtrees.mapInArrow(
        partial(_walk_subtrees, min_words), _SPAN_SCHEMA
    )
    rows = join_spans(
        duplicate_spans.groupBy("key").agg(
            flatten(collect_set("spans")).alias("spans")
        ),
        "left",
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "text string, n_removed bigint, spans array<array<int>>"
    )
    rows = rows.select(
        "row",
        inline(array(remove_spans_udf(when(col("spans").isNotNull(), text), "spans"))),
    )
    return unpack_columns(
        rows, "n_removed", text=coalesce("text", "row.text"), removed_spans=col("spans")
    )


def _hash_suffixes(
    groups: PrefixGroups, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text block and group, plus one row with the block's directory of text keys and offsets.

    Each suffix is stored as its position in the block and a 64-bit mark: 32 hash bits for its node and 32 for the
    preceding word. Suffixes of hot (crowded) nodes go in the directory row instead, so no group can overflow.
    """
    for batch in batches:
        for chunk in slice_by_size(batch["text"], block_bytes):
            words = Words.of(batch["text"][chunk])
            word_hashes = words.hashes()
            starts = words.window_starts(groups.depth)
            prev_hashes = np.concatenate([np.zeros(1, np.uint64), word_hashes])
            prev_hashes[words.bounds] = 0
            node_hashes = window_hashes(word_hashes, groups.depth)[starts]
            marks = node_hashes << np.uint64(32) | combine_hashes(
                node_hashes, prev_hashes[starts]
            ) >> np.uint64(32)
            group_ids, is_hot = groups.route(word_hashes, starts)
            order = group_ids.argsort(kind="stable")
            order = order[~is_hot[order]]
            bounds = run_offsets(group_ids[order])
            directory = np.stack(
                [batch["key"][chunk].to_numpy(), words.bounds[:-1]]
            ).tobytes()
            block_id = xxhash.xxh3_64_intdigest(directory) >> 1
            n_rows = len(bounds) - 1
            hot_suffixes = _delta_encode(
                starts[is_hot] * _N_STATES + _CROWDED, np.array([0, is_hot.sum()])
            )
            yield pa.record_batch(
                {
                    "group": np.append(
                        group_ids[order[bounds[:-1]]], block_id % groups.n_groups
                    ).astype(np.int32),
                    "block": np.full(n_rows + 1, block_id),
                    "places": pa.concat_arrays(
                        [_delta_encode(starts[order], bounds), hot_suffixes]
                    ),
                    "marks": to_blobs(marks[order], np.append(bounds, bounds[-1])),
                    "directory": pa.array([None] * n_rows + [directory], pa.binary()),
                }
            )


def _find_shared_suffixes(group: pa.Table) -> pa.Table:
    """Return each block's suffixes that share a node with another suffix. Directory rows are passed through."""
    directories = group.filter(pc.is_valid(group["directory"])).select(
        ["block", "places", "directory"]
    )
    suffixes = group.filter(pc.is_null(group["directory"]))
    marks, bounds = from_blobs(suffixes["marks"], np.uint64)
    order = marks.argsort()
    marks = marks[order]
    node_bounds = run_offsets(marks >> np.uint64(32))
    sizes = np.diff(node_bounds)
    is_diverse = marks[node_bounds[:-1]] != marks[node_bounds[1:] - 1]
    states = np.empty(len(marks), np.uint8)
    states[order] = (
        np.select([is_diverse, sizes > 1], [_LEFT_DIVERSE, _SHARED])
        .astype(np.uint8)
        .repeat(sizes)
    )
    shared = np.flatnonzero(states)
    encoded = _delta_encode(
        _delta_decode(suffixes["places"])[shared] * _N_STATES + states[shared],
        shared.searchsorted(bounds),
    )
    matches = pa.table(
        [suffixes["block"], encoded, pa.nulls(len(encoded), pa.binary())],
        schema=directories.schema,
    )
    return pa.concat_tables(
        [matches.filter(pc.greater(pc.binary_length(encoded), 0)), directories]
    )


def _compute_leaf_spans(block: pa.Table, depth: int) -> pa.Table:
    """For each text in a block, compute the word spans used as its leaf labels in the second phase."""
    keys, text_starts = np.frombuffer(
        block["directory"].drop_null()[0].as_py(), np.int64
    ).reshape(2, -1)
    matches = np.sort(_delta_decode(block["places"]))
    positions, states = np.divmod(
        matches[run_offsets(matches)[:-1]].astype(np.int64), _N_STATES
    )
    text_ids = text_starts.searchsorted(positions, "right") - 1
    is_boundary = np.ones(len(positions) + 1, bool)
    # End labels at a hot node so that its many leaves are identical and can be deduplicated.
    is_boundary[1:-1] = (
        (np.diff(positions) > 1)
        | (np.diff(text_ids) > 0)
        | (states[1:] != _SHARED)
        | (states[:-1] == _CROWDED)
    )
    leaf_bounds = np.flatnonzero(is_boundary)
    text_ids = text_ids[leaf_bounds[:-1]]
    spans = (
        np.column_stack(
            [positions[leaf_bounds[:-1]], positions[leaf_bounds[1:] - 1] + depth]
        )
        - text_starts[text_ids, None]
    )
    pairs = pa.ListArray.from_arrays(
        np.arange(len(spans) + 1) * 2, spans.ravel().astype(np.int32)
    )
    bounds = run_offsets(text_ids)
    return pa.table(
        {
            "key": keys[text_ids[bounds[:-1]]],
            "spans": pa.ListArray.from_arrays(bounds, pairs),
        }
    )


def _label_leaves(
    groups: PrefixGroups, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label each leaf with its words, each followed by a space.

    Among identical leaves, only those of the earliest document are sent to the subtree. The rest are already
    known to be duplicates and are emitted as spans with a null label.
    """
    for batch in batches:
        for chunk in slice_by_size(batch["text"], 2**19):
            earliest, duplicates = {}, defaultdict(list)
            for key, doc_id, text, spans in _iter_rows(
                [batch[chunk].sort_by("doc_id")]
            ):
                words = text.encode().split()
                for start, end in spans:
                    first_id, spans_by_key = earliest.setdefault(
                        b" ".join(words[start:end]) + b" ", (doc_id, {})
                    )
                    (spans_by_key if doc_id == first_id else duplicates).setdefault(
                        key, []
                    ).append((start, end))
            labels = Words.of(pa.array(list(earliest), pa.string()))
            group_ids = groups.route(labels.hashes(), labels.bounds[:-1])[0].tolist()
            rows = [
                (group_id, label, doc_id, key, spans)
                for group_id, (label, (doc_id, spans_by_key)) in zip(
                    group_ids, earliest.items()
                )
                for key, spans in spans_by_key.items()
            ]
            rows += [
                (key % groups.n_groups, None, None, key, _merge_spans(spans))
                for key, spans in duplicates.items()
            ]
            yield _to_record_batch(
                rows,
                group=pa.int32(),
                label=pa.binary(),
                doc_id=pa.int64(),
                **_SPAN_TYPES,
            )


@dataclass
class _Node:
    """A suffix tree node `depth` words below the root, tracking its earliest document and that document's spans."""

    depth: int
    first_id: int
    places: list[TextSpans]

    def adopt(self, child: "_Node") -> Iterator[TextSpans]:
        """Merge a completed child into this node, yielding the later document's spans as duplicates."""
        if child.first_id == self.first_id:
            self.places += child.places
            return
        duplicates = child.places
        if child.first_id < self.first_id:
            duplicates, self.first_id, self.places = (
                self.places,
                child.first_id,
                child.places,
            )
        for key, spans in duplicates:
            yield key, _merge_spans((start, start + self.depth) for start, _ in spans)


def _walk_subtrees(
    min_depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in batched(
        _find_duplicate_spans(_iter_rows(batches), min_depth), _ROWS_PER_BATCH
    ):
        yield _to_record_batch(rows, **_SPAN_TYPES)


def _find_duplicate_spans(
    leaves: Iterable[tuple], min_depth: int
) -> Iterator[TextSpans]:
    """Yield duplicate spans from sorted leaves, holding only nodes at least `min_depth` deep on the current path."""
    stack: list[_Node] = []

    def unwind_to(depth: int) -> Iterator[TextSpans]:
        while stack and stack[-1].depth > depth:
            child = stack.pop()
            if stack and stack[-1].depth >= depth:
                yield from stack[-1].adopt(child)
            elif depth >= min_depth:
                stack.append(_Node(depth, child.first_id, child.places))

    prev_label = b""
    for _, label, doc_id, key, spans in leaves:
        if label is None:
            yield key, spans
            continue
        leaf = _Node(label.count(b" "), doc_id, [(key, spans)])
        if label == prev_label:
            yield from stack[-1].adopt(leaf)
        else:
            yield from unwind_to(_count_common_prefix_words(prev_label, label))
            stack.append(leaf)
        prev_label = label
    yield from unwind_to(0)


def _count_common_prefix_words(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return left.count(b" ", 0, size - (difference.bit_length() + 7) // 8)


def _remove_spans(texts: pa.Array, lost: pa.Array) -> pa.Array:
    """Remove the word spans in `lost` from each text, including each removed word's trailing whitespace."""
    rows = []
    for text, spans in zip(texts.cast(pa.binary()), lost):
        text, spans = text.as_py(), _merge_spans(spans.as_py() or [])
        if spans:
            words = _WORD_AND_WHITESPACE_PATTERN.findall(text)
            for start, end in spans:
                words[start:end] = [b""] * (end - start)
            text = text[: len(text) - len(text.lstrip())] + b"".join(words)
            text = text if words[-1] else text.rstrip()
        rows.append((text, sum(end - start for start, end in spans), spans))
    return _to_record_batch(
        rows, text=pa.string(), n_removed=pa.int64(), spans=_SPAN_LIST_TYPE
    ).to_struct_array()


def _merge_spans(spans: Iterable[Span]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _delta_encode(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode each ascending segment of `values` so that it compresses well in the shuffle."""
    deltas = np.diff(values, prepend=0)
    segment_starts = bounds[bounds < len(values)]
    deltas[segment_starts] = values[segment_starts]
    return to_blobs(deltas.astype(np.uint32), bounds)


def _delta_decode(blobs: pa.ChunkedArray) -> np.ndarray:
    deltas, bounds = from_blobs(blobs, np.uint32)
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint32), deltas.cumsum(dtype=np.uint32)]
    )
    return prefix_sums[1:] - prefix_sums[bounds[:-1]][segment_ids(bounds)]


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batch(rows: Iterable[tuple], **types: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(types)))
