"""Batch tokenization with a SentencePiece model, encoding each distinct word only once."""

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tapehouse.llm.arrays import RaggedArray, lengths_to_offsets
from tapehouse.llm.words import split_at_offsets

SPACE = ord(" ")
_SPACE_MARKER = "▁"
# SentencePiece is fastest on strings of roughly this many words.
_WORDS_PER_CALL = 32
# Text that fails to round-trip if the model normalizes, collapses whitespace or lacks byte fallback.
_PROBE_TEXT = "  A ﬁ\n\U0010fffd  "


def _piece_to_bytes(model: SentencePieceProcessor, token_id: int) -> bytes:
    piece = model.id_to_piece(token_id)
    return (
        bytes.fromhex(piece[3:-1])
        if model.is_byte(token_id)
        else piece.replace(_SPACE_MARKER, " ").encode()
    )


@dataclass(frozen=True)
class SentencePieceEncoder:
    """An encoder for lossless SentencePiece models whose pieces never cross word boundaries."""

    model_bytes: bytes
    token_bytes: RaggedArray

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a ``.model`` file. Raises ``ValueError`` if the model is lossy or has multi-word pieces."""
        model = SentencePieceProcessor(model_file=path)
        token_bytes = [
            _piece_to_bytes(model, token_id) for token_id in range(len(model))
        ]
        is_lossless = (
            b"".join(token_bytes[token_id] for token_id in model.encode(_PROBE_TEXT))
            == f" {_PROBE_TEXT}".encode()
        )
        if not is_lossless or any(map(re.compile(b"[^ ] ").search, token_bytes)):
            raise ValueError(
                f"{path} changes its input or has pieces of several words."
            )
        return cls(Path(path).read_bytes(), RaggedArray.of_bytes(token_bytes))

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model_bytes)

    def encode(self, prefixed_texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each text. Non-empty texts must already include the model's dummy prefix space."""
        texts = RaggedArray.of_binary(
            pc.replace_substring(prefixed_texts.to_binary(), _SPACE_MARKER, " ")
        )
        is_space = texts.values == SPACE
        is_word_start = is_space & ~np.roll(is_space, 1)
        is_word_start[texts.offsets[:-1][texts.lengths > 0]] = True
        words = split_at_offsets(texts, np.flatnonzero(is_word_start))

        distinct_words = RaggedArray.of_binary(words.distinct)
        # Split after a text's trailing spaces so that they do not merge with the next word's leading spaces.
        forced_boundaries = (
            np.flatnonzero(
                distinct_words.values[distinct_words.offsets[1:] - 1] == SPACE
            )
            + 1
        )
        chunk_boundaries = np.union1d(
            np.r_[0 : len(distinct_words) : _WORDS_PER_CALL, len(distinct_words)],
            forced_boundaries,
        )
        chunks = RaggedArray(
            distinct_words.values, distinct_words.offsets[chunk_boundaries]
        )
        encoded = (
            self._model.encode(chunks[i][1:].tobytes().decode())
            for i in range(len(chunks))
        )
        token_ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        token_offsets = lengths_to_offsets(self.token_bytes.lengths[token_ids])
        return words.ids.spelled(
            RaggedArray(
                token_ids, np.searchsorted(token_offsets, distinct_words.offsets)
            )
        )
