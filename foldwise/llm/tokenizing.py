"""Batch tokenization with a per-task cache, so that each distinct word is tokenized only once."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from foldwise.llm.arrays import lengths_to_offsets, ranges, to_binary, encode_utf8

# A task clears its cache once the cached words and token ids exceed this size.
_REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 2048
# ASCII control characters and space, plus the UTF-8 lead bytes of all other whitespace.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


class TextEncoder:
    """Produces the same ids as a ``tokenizers`` file, without adding special tokens, truncating or padding.

    A plain byte-level BPE never merges across the start of a space that precedes a visible character, so texts
    are split there and each word's ids are cached. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(tokenizer_json)
        self._by_words = _is_plain_byte_level(settings)
        added_tokens = {
            token["id"]: token["content"].encode() for token in settings["added_tokens"]
        }
        self._begins_word = np.ones(256, bool)
        self._begins_word[
            _WHITESPACE_LEAD_BYTES + [content[0] for content in added_tokens.values()]
        ] = False
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.zeros(max(id_to_token) + 1, np.int64)
        self._token_bytes[list(id_to_token)] = [
            len(token) for token in id_to_token.values()
        ]
        self._forget()

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        encoded = encode_utf8(texts)
        if not self._by_words:
            ids = [
                self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
                for text in encoded
            ]
            return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
                [len(seq) for seq in ids]
            )

        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in encoded])
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[self._begins_word[data[spaces + 1]]]] = is_boundary[
            text_offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(data, boundaries).dictionary_encode()
        cache_indices = self._remember(words.dictionary)[words.indices.to_numpy()]
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        return (
            self._ids[ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.binary())
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, tokenizing and caching any misses."""
        if (
            self._words.nbytes + self._ids.nbytes + self._bounds.nbytes
            > _REMEMBERED_BYTES
        ):
            self._forget()
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        batches = (
            new_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids_of, batches)), np.uint32)
        byte_ends = np.cumsum(pc.binary_length(new_words).to_numpy())
        id_ends = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), byte_ends)
        self._words = pa.chunked_array([*self._words.chunks, new_words])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + id_ends])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _ids_of(self, words: pa.Array) -> list[int]:
        word_strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        return self._tokenizer.encode_batch_fast(
            [word_strings], is_pretokenized=True, add_special_tokens=False
        )[0].ids


def _is_plain_byte_level(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in settings["added_tokens"]
        )
    )
