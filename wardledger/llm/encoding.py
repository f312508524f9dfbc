"""Batched byte-level BPE encoding with a cache of previously encoded text chunks.

Byte-level BPE never merges across pre-tokens, and a space followed by a non-whitespace character
always starts a pre-token. Splitting there yields chunks, mostly words, whose concatenated token
ids are identical to those of the full text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from wardledger.llm.batches import (
    Batches,
    sizes_to_bounds,
    map_batches,
    concat_ranges,
    release_memory,
    small_batches,
)
from wardledger.llm.words import GOLDEN_GAMMA, Utf8Buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# The regex that a byte-level pre-tokenizer uses to split text.
PRE_TOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
ID_TYPE = np.dtype("<u4")
CACHE_BITS = 19
CACHED_IDS = 1 << 21
KEY_BYTES = 23
LONG_CHUNK_BYTES = 256
# Encoding needs about 30 bytes of working memory per byte of text.
ENCODED_BYTES = 1 << 18

_MAY_START_WHITE_SPACE = np.zeros(256, bool)
_MAY_START_WHITE_SPACE[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True


@dataclass(frozen=True)
class EncodedChunks:
    """A batch of encoded texts. Text ``i`` spans chunks ``bounds[i]`` up to ``bounds[i + 1]``."""

    text: Utf8Buffer
    bounds: np.ndarray
    byte_bounds: np.ndarray
    token_bounds: np.ndarray
    _pool: np.ndarray
    _pool_starts: np.ndarray

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the boundary offsets of each text."""
        ids = self._pool[concat_ranges(self._pool_starts, np.diff(self.token_bounds))]
        return ids, self.token_bounds[self.bounds]


class ChunkEncoder:
    """A caching encoder that matches ``tokenizers`` with special tokens treated as ordinary text.

    Each cache entry stores a chunk's bytes and size, so hits are exact, and the location of its
    token ids in a pool. Cache misses are encoded with ``tiktoken``, which is several times faster
    on the same vocabulary but fails on very long pre-tokens; long chunks fall back to
    ``tokenizers``.
    """

    def __init__(self, definition: str):
        self._definition = definition
        ranks = _build_token_ranks(json.loads(definition)["model"]["vocab"])
        self._merger = tiktoken.Encoding(
            "chunks",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self.forget()

    def encode(self, texts: pa.Array) -> EncodedChunks:
        if len(self._pool) > CACHED_IDS:
            self.forget()
        text = Utf8Buffer.of(texts)
        byte_bounds = _find_chunk_boundaries(text)
        starts = byte_bounds[:-1]
        sizes = np.diff(byte_bounds)
        bounds = np.searchsorted(byte_bounds, text.bounds)

        keys, slots = _compute_cache_keys(text, starts, sizes)
        *cached_keys, pool_refs = self._cache.take(slots, axis=0).T
        is_hit = (
            (cached_keys[0] == keys[0])
            & (cached_keys[1] == keys[1])
            & (cached_keys[2] == keys[2])
        )
        pool_refs = pool_refs.astype(np.int64)
        pool_starts = pool_refs >> 8
        n_ids = pool_refs & 0xFF

        misses = np.flatnonzero(~is_hit)
        ids, id_bounds = self._encode_new(text, starts[misses], sizes[misses])
        pool_starts[misses], n_ids[misses] = len(self._pool) + id_bounds[:-1], np.diff(
            id_bounds
        )
        self._pool = np.concatenate([self._pool, ids])
        cacheable = misses[sizes[misses] <= KEY_BYTES]
        pool_refs = (pool_starts[cacheable] << 8 | n_ids[cacheable]).astype(np.uint64)
        self._cache[slots[cacheable]] = np.column_stack(
            [*keys[:, cacheable], pool_refs]
        )
        return EncodedChunks(
            text, bounds, byte_bounds, sizes_to_bounds(n_ids), self._pool, pool_starts
        )

    def forget(self) -> None:
        """Clear the cache and release its memory."""
        self._cache = np.zeros((1 << CACHE_BITS, 4), np.uint64)
        self._pool = np.empty(0, ID_TYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """Fallback tokenizer for long chunks, loaded lazily as it duplicates the vocabulary."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        release_memory()
        return tokenizer

    def _encode_new(
        self, text: Utf8Buffer, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated chunks, then recover chunk boundaries from token byte lengths."""
        joined = text.data[concat_ranges(starts, sizes)].tobytes()
        bounds = sizes_to_bounds(sizes)
        is_long = sizes > LONG_CHUNK_BYTES
        is_boundary = np.ones(len(bounds), bool)
        is_boundary[1:-1] = (
            np.isin(starts[1:], text.bounds) | is_long[1:] | is_long[:-1]
        )
        parts = [np.empty(0, ID_TYPE)]
        for start, end in pairwise(np.flatnonzero(is_boundary)):
            segment = joined[bounds[start] : bounds[end]].decode()
            if is_long[start]:
                ids = self._tokenizer.encode(segment, add_special_tokens=False).ids
            else:
                ids = self._merger.encode_to_numpy(segment, disallowed_special=())
            parts.append(np.asarray(ids, ID_TYPE))
        ids = np.concatenate(parts)
        return ids, np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), bounds)


EncoderBatchFunction = Callable[[pa.RecordBatch, ChunkEncoder], Mapping]


def map_with_encoder(
    rows: DataFrame,
    step: EncoderBatchFunction,
    schema: str,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Apply ``step`` to each batch like ``map_text_batches``, also passing it an encoder.

    The cache is cleared after each task, as Spark reuses the worker for jobs that need the memory.
    """
    tokenizer = broadcast_tokenizer(rows.sparkSession, tokenizer_path)

    def rebatch_and_clear_cache(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from small_batches(batches, ENCODED_BYTES)
        encoder_for(tokenizer.value).forget()

    def process_batch(batch: pa.RecordBatch) -> Mapping:
        return step(batch, encoder_for(tokenizer.value))

    return map_batches(rows, process_batch, schema, rebatch_and_clear_cache)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file, read from ``TOKENIZER_DIR`` by default."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = file.read_text(encoding="utf-8")
    if not _is_plain_byte_bpe(json.loads(definition)):
        raise ValueError(
            f"{file} is not a plain byte-level BPE tokenizer with ids in merge order"
        )
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> ChunkEncoder:
    """Return the worker's cached encoder, so that the vocabulary is loaded only once."""
    return ChunkEncoder(definition)


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or model["type"] != "BPE"
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        merged_ids == sorted(merged_ids)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in config["added_tokens"])
    )


def _build_token_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Map token bytes to ranks. Visible bytes are stored as is, and the rest from U+0100 up."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(escaped_bytes, start=256))
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }


def _find_chunk_boundaries(text: Utf8Buffer) -> np.ndarray:
    spaces = np.flatnonzero(text.data == ord(" "))
    is_boundary = np.zeros(len(text.data) + 1, bool)
    is_boundary[spaces[~_MAY_START_WHITE_SPACE[text.padded[spaces + 1]]]] = True
    is_boundary[text.bounds - 1] = (
        False  # lookahead from a text's last byte reads the next text
    )
    is_boundary[text.bounds] = True
    return np.flatnonzero(is_boundary)


def _compute_cache_keys(
    text: Utf8Buffer, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's key (first ``KEY_BYTES`` bytes and size, in three uint64s) and slot."""
    keys = np.zeros((3, len(starts)), np.uint64)
    keys[0] = text.load(starts, sizes)
    for part in (1, 2):
        chunk_idx = np.flatnonzero(sizes > 8 * part)
        remaining_bytes = np.minimum(sizes[chunk_idx], KEY_BYTES) - 8 * part
        keys[part, chunk_idx] = text.load(starts[chunk_idx] + 8 * part, remaining_bytes)
    keys[2] |= np.minimum(sizes, 0xFF).astype(np.uint64) << np.uint64(56)
    hashes = (
        (keys[2] * GOLDEN_GAMMA + keys[1]) * GOLDEN_GAMMA + keys[0]
    ) * GOLDEN_GAMMA
    return keys, (hashes >> np.uint64(64 - CACHE_BITS)).view(np.int64)
