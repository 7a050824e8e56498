"""Vectorized word tokenization that represents words as offsets and 64-bit hashes instead of Python strings."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from foldwise.llm.arrays import lengths_to_offsets, mix64, ranges, encode_utf8

# Word patterns for text whose ASCII letters are already lowercased. Only ASCII characters act as delimiters.
WHITESPACE_DELIMITED_WORD = r"[^\x20\x09-\x0D]+"
PUNCTUATION_DELIMITED_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SPACE = ord(" ")
_LANE_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n) - 1 for n in range(_LANE_BYTES + 1)], np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans word indices ``bounds[t]:bounds[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array | pa.ChunkedArray, pattern: str) -> TokenizedTexts:
        """Lowercase ASCII letters and split the texts into words matching ``pattern``."""
        word_regex = re.compile(pattern.encode())
        table = bytes(
            byte if word_regex.match(bytes([byte])) else _SPACE
            for byte in bytes(range(256)).lower()
        )
        encoded = encode_utf8(texts)
        data = b" ".join([b"", *encoded, b" " * _LANE_BYTES]).translate(table)
        is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(
                starts, lengths_to_offsets([len(text) + 1 for text in encoded])
            ),
        )

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def phrase(self, start: int, end: int) -> str:
        """Return the words from ``start`` to ``end`` (exclusive), joined by single spaces."""
        return (
            b" ".join(
                self.data[self.starts[start] : self.ends[end - 1]].split()
            ).decode()
            if start < end
            else ""
        )

    def hashes(self) -> np.ndarray:
        """Hash each word in full, eight bytes at a time."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(self._lanes(self.starts, self.ends))
            + lengths.view(np.uint64) * _GOLDEN_RATIO
        )
        long_idx = np.flatnonzero(lengths > _LANE_BYTES)
        n_tail_lanes = (lengths[long_idx] - 1) // _LANE_BYTES
        lane_idx = ranges(1, n_tail_lanes)
        word_idx = np.repeat(long_idx, n_tail_lanes)
        tail = mix64(
            self._lanes(
                self.starts[word_idx] + _LANE_BYTES * lane_idx, self.ends[word_idx]
            )
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(tail + lane_idx.view(np.uint64) * _GOLDEN_RATIO),
            lengths_to_offsets(n_tail_lanes)[:-1],
        )
        return mix64(hashes)

    def ending_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash the ``n_bytes``-byte suffix of each word."""
        return mix64(
            self._lanes(np.maximum(self.starts, self.ends - n_bytes), self.ends)
        )

    def _lanes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return (
            sliding_windows[starts]
            & _LOW_BYTE_MASKS[np.minimum(ends - starts, _LANE_BYTES)]
        )


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word position. The caller must drop n-grams that cross a text boundary."""
    count = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:count].copy()
    for shift in range(1, n):
        ngram_hashes *= _GOLDEN_RATIO
        ngram_hashes += word_hashes[shift : shift + count]
    return mix64(ngram_hashes)
