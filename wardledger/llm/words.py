"""Vectorized word tokenization and hashing of text batches, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardledger.llm.batches import sizes_to_bounds, concat_ranges

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class Utf8Buffer:
    """Texts stored as one ragged byte array; null texts are treated as empty."""

    padded: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Utf8Buffer:
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        text_bytes = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
        return cls(
            np.concatenate([text_bytes, np.zeros(8, np.uint8)]), bounds - bounds[0]
        )

    @property
    def data(self) -> np.ndarray:
        return self.padded[:-8]

    def code_points_before(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of code points in the batch before each byte offset."""
        return offsets - np.searchsorted(self._continuation_bytes, offsets)

    def load(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian integer."""
        strided_view = np.ndarray(len(self.padded) - 7, "<u8", self.padded, strides=1)
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    def hash_spans(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span."""
        hashes = mix64(
            self.load(starts, sizes) + sizes.astype(np.uint64) * GOLDEN_GAMMA
        )
        remaining = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_SPAN, 8):
            next_block = self.load(
                starts[remaining] + offset, sizes[remaining] - offset
            )
            hashes[remaining] = mix64(hashes[remaining] + next_block)
            remaining = remaining[sizes[remaining] > offset + 8]
        for i in remaining:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.padded[starts[i] : starts[i] + sizes[i]]
            )
        return hashes

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of words; text ``i`` contains the words in ``[bounds[i], bounds[i + 1])``."""

    text: Utf8Buffer
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> WordSpans:
        """Split on ASCII whitespace, lowercasing only ASCII letters."""
        text = Utf8Buffer.of(pc.ascii_lower(texts))
        return cls._runs(
            text, (text.data != ord(" ")) & ~_in_char_range(text.data, "\t", "\r")
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> WordSpans:
        """Find lowercased runs of ASCII alphanumerics and non-ASCII, non-punctuation characters."""
        text = Utf8Buffer.of(pc.utf8_lower(texts))
        data = text.data
        in_word = (
            _in_char_range(data, "a", "z")
            | _in_char_range(data, "0", "9")
            | (data >= 0x80)
        )
        # Exclude UTF-8 Latin-1 symbols (C2 xx) and general and CJK punctuation (E2 80, E3 80).
        symbols = np.flatnonzero(data == 0xC2)
        punct = np.flatnonzero(data | 1 == 0xE3)
        punct = punct[text.padded[punct + 1] == 0x80]
        in_word[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = (
            False
        )
        return cls._runs(text, in_word)

    @classmethod
    def _runs(cls, text: Utf8Buffer, in_word: np.ndarray) -> WordSpans:
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(text, starts, ends - starts, np.searchsorted(starts, text.bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.text.hash_spans(self.starts, self.sizes)

    def span(self, row: int, first: int, end: int) -> list[int]:
        """Return the start and end code point offsets of words ``[first, end)`` in one text."""
        first = self.bounds[row] + first
        last = self.bounds[row] + end - 1
        offsets = [
            self.text.bounds[row],
            self.starts[first],
            self.starts[last] + self.sizes[last],
        ]
        text_start, *span = self.text.code_points_before(np.array(offsets)).tolist()
        return [offset - text_start for offset in span]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one occurrence index per distinct word, and each word's vocabulary index."""
        encoded = pa.array(self.hashes).dictionary_encode()
        vocab_indices = encoded.indices.to_numpy()
        representatives = np.empty(len(encoded.dictionary), np.int64)
        representatives[vocab_indices] = np.arange(len(vocab_indices))
        return representatives, vocab_indices

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``width``-word shingle hashes and bounds; a shorter text forms one shingle."""
        counts = self.counts
        n_shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        shingle_starts = concat_ranges(self.bounds[:-1], n_shingles)
        n_words = np.repeat(counts, n_shingles)
        hashes = np.zeros(len(shingle_starts), np.uint64)
        for offset in range(width):
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes.take(shingle_starts + offset, mode="clip") * (
                offset < n_words
            )
        return mix64(hashes), sizes_to_bounds(n_shingles)


def _in_char_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)
