"""Encode text with the tokenizers library, caching token ids per distinct word."""

import json
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from tapehouse.llm.arrays import RaggedArray
from tapehouse.llm.words import byte_class, in_byte_class, split_words

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 64
_SEPARATOR = "\x01"
_PUNCTUATION = byte_class(lambda byte: byte in b".,")
_LETTER = byte_class(bytes.isalpha)
_PROBE_TEXT = "One, two.  Three's\tfour\n5.6 é,\r\nend. "


class WordEncoder:
    """Wrapper around a tokenizer loaded from a JSON file. Adds no special tokens.

    If the tokenizer drops whitespace and splits letters from punctuation, texts are encoded word by word and each
    worker caches the first ``_MAX_CACHED_WORDS`` words it sees. Otherwise, whole texts are passed to the tokenizer.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self._known: dict[bytes, bytes] = {}
        self._separator = self._ids(_SEPARATOR)
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        probe_ids = (
            len(self._separator) == 1
            and self._encode_words(
                RaggedArray.of_bytes([_PROBE_TEXT.encode()])
            ).values.tolist()
        )
        self._by_word = probe_ids == self._ids(_PROBE_TEXT)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _packed_ids(self, text: bytes) -> bytes:
        return np.array(self._ids(text.decode()), "<u4").tobytes()

    def _encode_together(self, words: list[bytes]) -> list[bytes]:
        """Encode several words in one call to amortise the call overhead, then split the ids on the separator."""
        ids = np.array(
            self._ids(f" {_SEPARATOR} ".join(map(bytes.decode, words))), "<u4"
        )
        separator_offsets = (4 * np.flatnonzero(ids == self._separator[0])).tolist()
        if len(separator_offsets) != len(words) - 1:
            return list(map(self._packed_ids, words))
        packed = ids.tobytes()
        return [
            packed[start + 4 : end]
            for start, end in pairwise([-4, *separator_offsets, len(packed)])
        ]

    def _encode_words(self, texts: RaggedArray) -> RaggedArray:
        punctuation_offsets = np.flatnonzero(in_byte_class(texts.values, _PUNCTUATION))
        words = split_words(
            texts,
            cuts=punctuation_offsets[
                in_byte_class(texts.values[punctuation_offsets - 1], _LETTER)
            ],
        )
        distinct_words = words.distinct.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, distinct_words))
        uncached_indices = [index for index, ids in enumerate(encoded) if ids is None]
        uncached_words = [distinct_words[index] for index in uncached_indices]
        batches = (
            uncached_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(uncached_words), _WORDS_PER_CALL)
        )
        for index, word, ids in zip(
            uncached_indices,
            uncached_words,
            chain.from_iterable(map(self._encode_together, batches)),
        ):
            encoded[index] = ids
            if (
                len(self._known) < _MAX_CACHED_WORDS
                and len(word) <= _MAX_CACHED_WORD_LENGTH
            ):
                self._known[word] = ids
        return words.ids.spelled(RaggedArray.of_bytes(encoded, "<u4"))

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each UTF-8 text."""
        if self._by_word:
            return self._encode_words(texts)
        return RaggedArray.of_bytes(
            [self._packed_ids(texts[row].tobytes()) for row in range(len(texts))], "<u4"
        )
