"""Token counting backed by a cache table, so each distinct text is encoded once per tokenizer."""

import hashlib
import os
from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, sha2, unhex

from meterlens.llm.batches import Words, counts_to_offsets, sliced_udf
from meterlens.llm.columns import (
    pack_columns,
    unpack_columns,
    normalise_whitespace,
    text_or_empty,
)
from meterlens.llm.staging import skew_aware_join, scratch_tables, staged
from meterlens.scaling.limits import can_broadcast
from meterlens.storage import exists

_CACHE_SCHEMA = "digest binary, n_tokens bigint"
_WORD_CACHE_SIZE = 2**19
_PROBE_TEXT = " It's  1,50\té\n\ńa\x0b-\x0cnaïve\r\n's "


class TokenCounter(ABC):
    """Tokenizer interface used by the cache. Instances are serialised and sent with each task."""

    @property
    @abstractmethod
    def version(self) -> str:
        """Return a hash of everything, other than the text, that affects the token count."""

    def normalised(self, text: Column) -> Column:
        """Normalise the text to improve the cache hit rate without changing its token count."""
        return text

    @abstractmethod
    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text, without truncation."""


@dataclass
class SentencePieceCounter(TokenCounter):
    """Token counter for any SentencePiece model type. Excludes BOS and EOS tokens."""

    definition: bytes

    @property
    def version(self) -> str:
        return hashlib.sha256(
            f"{sentencepiece.__version__}\n".encode() + self.definition
        ).hexdigest()

    def count(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(self._processor.encode(text.as_py())) for text in texts], pa.int64()
        )

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.definition)


@dataclass
class HuggingFaceCounter(TokenCounter):
    """Token counter for Hugging Face `tokenizers`, with no added special tokens, truncation or padding."""

    definition: str
    drops_white_space: bool
    _word_counts: dict[str, int] = field(default_factory=dict)

    @property
    def version(self) -> str:
        parts = tokenizers.__version__, str(self.drops_white_space), self.definition
        return hashlib.sha256("\n".join(parts).encode()).hexdigest()

    def normalised(self, text: Column) -> Column:
        return normalise_whitespace(text) if self.drops_white_space else text

    def count(self, texts: pa.Array) -> pa.Array:
        if not self.drops_white_space:
            return pa.array(
                [len(self._encode(text.as_py())) for text in texts], pa.int64()
            )
        words = Words.of(texts)
        dict_encoded = words.values.dictionary_encode()
        word_cache = self._word_counts
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        if len(word_cache) > _WORD_CACHE_SIZE:
            word_cache.clear()
        if uncached_words := [
            word for word in distinct_words if word not in word_cache
        ]:
            word_ids = np.array(
                self._encode(uncached_words, is_pretokenized=True).word_ids, np.int64
            )
            word_cache.update(
                zip(
                    uncached_words,
                    np.bincount(word_ids, minlength=len(uncached_words)).tolist(),
                )
            )
        counts = np.fromiter(
            map(word_cache.get, distinct_words), np.int64, len(distinct_words)
        )[dict_encoded.indices.to_numpy()]
        return pa.array(np.diff(counts_to_offsets(counts)[words.bounds]))

    def _encode(
        self, text: str | list[str], is_pretokenized: bool = False
    ) -> tokenizers.Encoding:
        return self._tokenizer.encode(
            text, is_pretokenized=is_pretokenized, add_special_tokens=False
        )

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def load_token_counter(path: str, drops_white_space: bool = False) -> TokenCounter:
    """Load a token counter from a SentencePiece `.model` file or a Hugging Face `tokenizers` JSON file.

    Set `drops_white_space` if the Hugging Face tokenizer splits on whitespace and emits no tokens for it.
    Texts that differ only in whitespace then share a cache entry, and each task encodes a word only once.
    Raises ValueError if the flag is set for a SentencePiece model or a tokenizer that fails a probe text check.
    """
    if path.endswith(".model"):
        if drops_white_space:
            raise ValueError(f"White space is part of the pieces of {path}.")
        return SentencePieceCounter(Path(path).read_bytes())
    definition = Path(path).read_text(encoding="utf-8")
    if drops_white_space:
        probe = pa.array([_PROBE_TEXT])
        if HuggingFaceCounter(definition, True).count(probe) != HuggingFaceCounter(
            definition, False
        ).count(probe):
            raise ValueError(
                f"White space changes the number of tokens that {path} gives."
            )
    return HuggingFaceCounter(definition, drops_white_space)


def count_tokens(docs: DataFrame, counter: TokenCounter, cache_path: str) -> DataFrame:
    """Replace `text` with `n_bytes` (its UTF-8 length) and `n_tokens`. Both are 0 for null or empty text.

    `cache_path` points to a Parquet table of counts, keyed by the SHA-256 of the normalised text and
    partitioned by tokenizer version. It does not have to exist yet. Only cache misses are encoded; they are
    deduplicated first and then appended to the cache. Concurrent or repeated runs may write duplicate
    entries, which are harmless. All input rows are preserved.
    """
    spark = docs.sparkSession
    partition_path = f"{cache_path}/tokenizer={counter.version}"
    digest = unhex(sha2(counter.normalised(text_or_empty()), 256)).alias("digest")
    n_bytes = octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    hashed_docs = staged(docs.select(pack_columns(docs, "text"), digest, n_bytes))

    with scratch_tables(spark, "token_counts") as stage:
        cache_misses = stage(
            hashed_docs.select("digest")
            .distinct()
            .join(_read_cache(spark, partition_path), "digest", "anti")
        )
        if not cache_misses.isEmpty():
            # Broadcast the misses when they are small enough, to avoid shuffling the text of cache hits.
            cache_misses = (
                broadcast(cache_misses) if can_broadcast(cache_misses) else cache_misses
            )
            texts = docs.select(digest, text_or_empty().alias("text")).dropDuplicates(
                ["digest"]
            )
            n_tokens = sliced_udf(counter.count, "bigint")("text").alias("n_tokens")
            new_entries = stage(
                texts.join(cache_misses, "digest", "semi").select("digest", n_tokens)
            )
            new_entries.hint("rebalance").write.parquet(partition_path, "append")
    cache_entries = _read_cache(spark, partition_path).join(
        hashed_docs.groupBy("digest").count(), "digest"
    )
    token_counts = staged(
        cache_entries.groupBy("digest", "count").agg(
            F.min("n_tokens").alias("n_tokens")
        )
    )
    return unpack_columns(
        skew_aware_join(hashed_docs, token_counts, "digest", "count", "left"),
        "n_bytes",
        "n_tokens",
    )


def _read_cache(spark: SparkSession, partition_path: str) -> DataFrame:
    return spark.read.schema(_CACHE_SCHEMA).parquet(
        *([partition_path] if exists(spark, partition_path) else [])
    )
