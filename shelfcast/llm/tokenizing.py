"""Batch tokenisation with a per-worker cache that avoids re-encoding repeated words."""

import os
import re
import string
from array import array
from collections.abc import Callable
from itertools import accumulate, chain
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfcast.llm.arrays import (
    Ragged,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
)
from shelfcast.sources.paths import Location

Model = TypeVar("Model")

TEXT_BYTES_PER_CALL = 1 << 20
_REMEMBERED_BYTES = 20 << 20
_SLOTS = 1 << 22
_WORDS_PER_CALL = 1 << 9

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
_PROBE_TEXT = (
    "It's  Zoë, of the 42nd St.\n\n Ünï... in the café\t(a b) ,x. 日本 é   end "
)


def vocabulary_file(name: str, folder: Location | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def broadcast_model(
    spark: SparkSession, path: Location, build: Callable[[bytes], Model]
) -> Callable[[], Model]:
    """Broadcast a tokenizer file and return a function that lazily builds its model.

    The file's size is bounded by the vocabulary. Python workers reuse broadcast values across tasks, so the model and
    its cache are reused too.
    """
    broadcast = spark.sparkContext.broadcast({"definition": Path(path).read_bytes()})

    def get_model() -> Model:
        if "model" not in broadcast.value:
            broadcast.value["model"] = build(broadcast.value["definition"])
        return broadcast.value["model"]

    return get_model


class CachedWordEncoder:
    """Encodes texts word by word, keeping token ids in a size-bounded cache.

    The cache is direct-mapped: a word's hash selects a single slot, and a byte comparison confirms the hit.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[list[int]]]):
        self._encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        """Reset the cache so that every slot points to entry 0, the empty word."""
        self._slots = np.zeros(_SLOTS, np.int32)
        self._bytes, self._ids = bytearray(), array("i")
        self._word_starts, self._id_starts = array("i", [0, 0]), array("i", [0, 0])

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache entry index of each of the distinct ``words``, encoding and caching any misses."""
        data, offsets = flatten_bytes(words)
        slots = (hash_spans(data, offsets[:-1], offsets[1:]) % _SLOTS).view(np.int64)
        entries = self._slots[slots]
        n_cached = len(self._word_starts) - 1
        misses = np.flatnonzero(
            pc.not_equal(self._spelt(entries), words).to_numpy(zero_copy_only=False)
        )
        entries[misses] = self._slots[slots[misses]] = n_cached + np.arange(len(misses))
        self._learn(words.take(misses))
        return entries

    def _spelt(self, entries: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._word_starts), pa.py_buffer(self._bytes)]
        return pa.Array.from_buffers(
            pa.binary(), len(self._word_starts) - 1, buffers
        ).take(entries)

    def _learn(self, words: pa.Array) -> None:
        data, offsets = flatten_bytes(words)
        self._word_starts.fromlist((len(self._bytes) + offsets[1:]).tolist())
        self._bytes += data.tobytes()
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(texts), _WORDS_PER_CALL):
            encoded = self._encode_words(texts[start : start + _WORDS_PER_CALL])
            self._id_starts.extend(
                accumulate(map(len, encoded), initial=self._id_starts.pop())
            )
            self._ids.fromlist(list(chain.from_iterable(encoded)))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
    ) -> Ragged:
        """Return the token ids of each text. ``is_boundary[i]`` means that no token spans bytes ``i`` and ``i + 1``."""
        if len(self._bytes) > _REMEMBERED_BYTES:
            self._forget()
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_boundary
        is_word_start[offsets] = True
        word_starts = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_starts).dictionary_encode()
        entries = self._entries(words.dictionary)
        id_starts = np.frombuffer(self._id_starts, np.int32)
        indices = words.indices.to_numpy()
        starts = id_starts[entries][indices]
        lengths = (id_starts[entries + 1] - id_starts[entries])[indices]
        ids = np.frombuffer(self._ids, np.int32)[concat_ranges(starts, lengths)]
        return ids, lengths_to_offsets(lengths)[np.searchsorted(word_starts, offsets)]


class DocumentEncoder:
    """Encodes documents with a ``tokenizers`` definition and appends ``end_id`` to each.

    Byte-level tokenizers split text into words before merging, so they can use a ``CachedWordEncoder``. Falls back to
    encoding whole texts if word-by-word encoding gives different token ids for a probe text.
    """

    def __init__(self, definition: bytes, end_id: int):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self.largest_id = max(self._tokenizer.get_vocab_size() - 1, end_id)
        self._spelling = {ord(letter): self._spell(letter) for letter in _LETTERS}
        self._spelling[ord(" ")] = self._spell(" a").removesuffix("a")
        self._memo = CachedWordEncoder(self._encode_words)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.lstrip or token.rstrip or re.search("(?s).[\0-;]", token.content)
            for token in added_tokens
        ):
            self._memo = None
        elif self._by_word(pa.array([_PROBE_TEXT]))[0].tolist() != self._encode(
            _PROBE_TEXT
        ):
            self._memo = None

    def _spell(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to ``text``."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        # Letter-only words can skip normalisation and regex splitting, which cost three times as much as merging.
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        is_plain = _PLAIN_WORD.fullmatch
        return [
            (
                [token.id for token in tokenize(word.translate(char_map))]
                if is_plain(word)
                else self._encode(word)
            )
            for word in words
        ]

    def _by_word(self, texts: pa.Array) -> Ragged:
        data, offsets = flatten_bytes(texts)
        return self._memo.encode(data, offsets, _find_word_boundaries(data))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, followed by ``end_id``."""
        if self._memo:
            ids, offsets = self._by_word(texts)
        else:
            encoded = [self._encode(text) for text in texts.to_pylist()]
            ids = np.fromiter(chain.from_iterable(encoded), np.int32)
            offsets = lengths_to_offsets(list(map(len, encoded)))
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the adjacent byte pairs that byte-level tokenizers always split."""
    padded = np.pad(data, 1)
    lookbehind = padded[:-3]
    left = data[:-1]
    right = data[1:]
    lookahead = padded[3:]

    def is_visible_ascii(byte: np.ndarray) -> np.ndarray:
        return (byte > 32) & (byte < 127)

    def is_ascii_letter(byte: np.ndarray) -> np.ndarray:
        return (byte | 32) - ord("a") < 26

    # 0xC3 is the UTF-8 lead byte of accented Latin letters, but also of the multiplication and division signs.
    is_accented = (lookbehind == 0xC3) & (left | 32 != 0xB7)
    return (
        ((right == ord(" ")) & (is_visible_ascii(left) | is_visible_ascii(lookahead)))
        | ((is_ascii_letter(left) | is_accented) & (right <= ord(";")))
        | (
            is_visible_ascii(lookbehind)
            & (left == ord("\n"))
            & (is_ascii_letter(right) | (right == 0xC3))
        )
    )
