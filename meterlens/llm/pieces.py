"""SentencePiece encoding and decoding for BPE models, using backtracking instead of iterative merging.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is *compatible*: encoding their
concatenated text gives the same two pieces. Exactly one sequence has this property. The encoder searches for it
from left to right, trying the longest match first, then shorter ones, and backtracking when none is compatible.
Positions it has backtracked from are never retried, so the running time is linear in the text length.
"""

import re
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from meterlens.llm.batches import (
    to_blobs,
    to_struct_array,
    counts_to_offsets,
    from_blobs,
    sliced_udf,
)
from meterlens.llm.columns import text_or_empty

_SPACE_MARK = "▁"
_CACHE_SIZE = 2**18
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
# Detects unsupported models: a unigram model, or any normalisation, would encode this text differently.
_PROBE_TEXT = "  Ｕnbelievably  ﬁne\tinternationalisations: 1234,5 é \U0001f9ff thermoelectrochemistry "


class PieceModel:
    """A BPE tokeniser whose pieces use plain spaces instead of the space marker. It is serialised with each task."""

    def __init__(
        self,
        pieces: dict[str, tuple[int, float]],
        byte_ids: list[int],
        surfaces: list[bytes],
        end_id: int,
    ):
        self.ids = {piece: piece_id for piece, (piece_id, _) in pieces.items()}
        self.scores = {piece: score for piece, (_, score) in pieces.items()}
        self.byte_ids = byte_ids
        self.surfaces = pa.array(surfaces, pa.binary())
        self.end_id = end_id
        self.shorter = {}
        self.may_adjoin = np.zeros((256, 256), bool)
        self.may_adjoin[:, 0x80:0xC0] = True
        self.opens_with_space = np.zeros(len(surfaces), bool)
        for piece, piece_id in self.ids.items():
            prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
            self.shorter[piece] = next(
                (prefix for prefix in prefixes if prefix in pieces), piece[0]
            )
            self.opens_with_space[piece_id] = piece[0] == " "
            for byte_pair in pairwise(piece.encode()):
                self.may_adjoin[byte_pair] = True

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    def merge(self, text: str) -> list[str]:
        """Encode with reference BPE: repeatedly merge the highest-scoring adjacent pair, leftmost first on ties."""
        symbols, get_score = list(text), self.scores.get
        pair_scores = [
            get_score(left + right, -inf) for left, right in pairwise(symbols)
        ]
        while pair_scores and (best_score := max(pair_scores)) > -inf:
            idx = pair_scores.index(best_score)
            symbols[idx] += symbols.pop(idx + 1)
            del pair_scores[idx]
            if idx:
                pair_scores[idx - 1] = get_score(symbols[idx - 1] + symbols[idx], -inf)
            if idx < len(pair_scores):
                pair_scores[idx] = get_score(symbols[idx] + symbols[idx + 1], -inf)
        return symbols

    def backtrack(self, text: str) -> list[str]:
        """Return the same pieces as `merge`, by backtracking. Each out-of-vocabulary character is its own piece."""
        longest_match = [*text, ""]
        for last_idx, piece in self._matcher.iter(text):
            longest_match[last_idx + 1 - len(piece)] = piece
        failed_bitset = bytearray(len(text) // 8 + 1)
        is_compatible = self._is_compatible
        longest_prefix = self.shorter
        pieces = [""]
        position = 0
        piece = longest_match[0]
        while piece:
            end = position + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and is_compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                position, piece = end, longest_match[end]
                continue
            while len(piece) == 1:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)
            piece = longest_prefix[piece]
        return pieces[1:]

    def encode(self, texts: pa.Array, add_end: bool) -> pa.Array:
        """Encode each text as a list of token ids.

        Texts are split between bytes that are never adjacent in any piece, and each distinct segment is encoded once.
        """
        dummy_prefix = pc.if_else(pc.equal(texts, ""), "", " ")
        prefixed_texts = pc.binary_join_element_wise(
            dummy_prefix,
            pc.replace_substring(texts.cast("string"), _SPACE_MARK, " "),
            "",
        )
        data, bounds = from_blobs(prefixed_texts, np.uint8)
        is_split_point = np.ones(len(data) + 1, bool)
        is_split_point[1:-1] = ~self.may_adjoin.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split_point[bounds] = True
        split_points = np.flatnonzero(is_split_point)
        segments = to_blobs(data, split_points).dictionary_encode()
        encoded_segments = pa.array(
            map(self._segment_ids, segments.dictionary.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        ids, segment_bounds = from_blobs(
            encoded_segments.take(segments.indices), np.int32
        )
        bounds = segment_bounds[split_points.searchsorted(bounds)]
        if add_end:
            ids = np.insert(ids, bounds[1:], self.end_id)
            bounds = bounds + np.arange(len(bounds))
        return pa.ListArray.from_arrays(bounds, ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        has_text = pc.binary_length(self.surfaces).to_numpy().take(ids, mode="clip") > 0
        has_text &= (ids >= 0) & (ids < len(self.surfaces))
        ids = ids[has_text]
        bounds = counts_to_offsets(has_text)[
            counts_to_offsets(id_lists.value_lengths().to_numpy())
        ]
        data, offsets = from_blobs(self.surfaces.take(ids), np.uint8)
        texts = []
        for start, stop in pairwise(bounds):
            text_bytes = data[
                offsets[start]
                + (start < stop and self.opens_with_space[ids[start]]) : offsets[stop]
            ]
            try:
                texts.append(text_bytes.tobytes().decode())
            except UnicodeDecodeError:
                texts.append(
                    _ESCAPED_BYTE_PATTERN.sub(
                        "�", text_bytes.tobytes().decode(errors="surrogateescape")
                    )
                )
        return pa.array(texts, pa.string())

    @cached_property
    def _matcher(self) -> ahocorasick.Automaton:
        matcher = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                matcher.add_word(piece, piece)
        matcher.make_automaton()
        return matcher

    @cached_property
    def _is_compatible(self) -> Callable[[str, str], bool]:
        """Cached compatibility check for two adjacent pieces. An empty `left` marks the start of the text."""
        return lru_cache(_CACHE_SIZE)(
            lambda left, right: self.merge(left + right) == [left, right][not left :]
        )

    @cached_property
    def _segment_ids(self) -> Callable[[bytes], bytes]:
        @lru_cache(_CACHE_SIZE)
        def encode_segment(segment: bytes) -> bytes:
            ids = array("i")
            for piece in self.backtrack(segment.decode()):
                if piece in self.ids:
                    ids.append(self.ids[piece])
                else:
                    ids.extend(self.byte_ids[byte] for byte in piece.encode())
            return ids.tobytes()

        return encode_segment


def load_piece_model(path: str) -> PieceModel:
    """Load a BPE model with byte fallback and no normalisation. Raises ValueError for any other kind of model."""
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, surfaces = {}, []
    for piece_id in range(len(processor)):
        piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
        if processor.is_byte(piece_id):
            surfaces.append(bytes.fromhex(piece[3:-1]))
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces.append(processor.decode([piece_id]).encode())
        else:
            surfaces.append(piece.encode())
            pieces[piece] = piece_id, processor.get_score(piece_id)
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    model = PieceModel(pieces, byte_ids, surfaces, processor.eos_id())
    if model.encode(pa.array([_PROBE_TEXT]), add_end=False).to_pylist() != [
        processor.encode(_PROBE_TEXT)
    ]:
        raise ValueError(
            f"{path} is not a BPE model with byte fallback and without normalisation."
        )
    return model


def encode_texts(docs: DataFrame, model: PieceModel, add_end: bool = True) -> DataFrame:
    """Add `ids`, the token ids of the full `text`, matching the output of the sentencepiece library.

    A null or empty text yields only the EOS id, if `add_end` is set. Rows are encoded independently, including
    duplicates.
    """
    return docs.withColumn(
        "ids",
        sliced_udf(partial(model.encode, add_end=add_end), "array<int>")(
            text_or_empty()
        ),
    )


def decode_ids(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the `ids` column into a `decoded` text column.

    Control, null and out-of-vocabulary ids are skipped, and a null array decodes to an empty string.
    Each invalid UTF-8 byte is replaced with U+FFFD.
    """
    ids = coalesce("ids", F.array().cast("array<int>"))
    return rows.withColumn("decoded", sliced_udf(model.decode, "string")(ids))


def encode_and_decode(
    docs: DataFrame, model: PieceModel, add_end: bool = True
) -> DataFrame:
    """Run the equivalent of `encode_texts` and `decode_ids` in one UDF, to avoid sending the ids through the JVM."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts, add_end)
        return to_struct_array(ids=ids, decoded=model.decode(ids))

    result = sliced_udf(round_trip, "ids array<int>, decoded string")(text_or_empty())
    return docs.withColumns({"ids": result.ids, "decoded": result.decoded})
