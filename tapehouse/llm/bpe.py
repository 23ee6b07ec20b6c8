"""Byte-level BPE encoding and decoding, vectorized with NumPy.

The distinct words in a batch of texts are stored in one flat array of symbols. Each round merges the lowest-ranked
pair of every word at once. Ranks are looked up by binary search in the sorted pair keys, and only for changed pairs.
"""

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from tapehouse.llm.arrays import (
    RaggedArray,
    changes,
    lookup_sorted,
    positions_in_runs,
    iter_chunk_ranges,
    concat_ranges,
    make_struct_array,
)
from tapehouse.llm.staging import broadcast
from tapehouse.llm.words import CHUNK_BYTES, split_at_offsets, make_text_udf

_NO_RANK = np.iinfo(np.int32).max
# A word is a contraction, or a run of one of these classes or of other characters, with an optional leading space.
_CHAR_CLASS_PATTERNS = (r"\s", r"\p{L}", r"\p{N}")
_WHITESPACE_CLASS = 1
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def _byte_symbols() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next unused code point from 256."""
    substitutes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(substitutes))
        for byte in range(256)
    ]


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the one-based character class of each code point, or 0 if it matches none.

    Regex engines differ in their Unicode version, so this uses the ``tokenizers`` engine that vocabulary files target.
    """
    is_present = np.zeros(code_points.max(initial=0) + 1, bool)
    is_present[code_points] = True
    characters = "".join(map(chr, np.flatnonzero(is_present)))
    class_lookup = np.zeros(len(is_present), np.uint8)
    for class_id, pattern in enumerate(_CHAR_CLASS_PATTERNS, 1):
        class_lookup[
            list(
                map(
                    ord,
                    normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
                        characters
                    ),
                )
            )
        ] = class_id
    return class_lookup[code_points]


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a word in the UTF-8 texts delimited by ``offsets``."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    is_lead_byte = data >> 6 != 0b10
    start_mask = np.zeros(len(data), bool)
    start_mask[offsets[offsets < len(data)]] = True
    is_text_start = start_mask[is_lead_byte]
    classes = _classify_code_points(code_points)
    is_boundary = is_text_start | changes(classes)

    # Split off the last character of a whitespace run that precedes a word; a plain space becomes that word's prefix.
    is_space = classes == _WHITESPACE_CLASS
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_start[1:]
    is_boundary[:-1] |= is_last_space
    is_boundary[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(contraction) <= len(code_points)]
        for i, letter in enumerate(contraction[1:], 1):
            matches = matches[
                (code_points[matches + i] == ord(letter)) & ~is_text_start[matches + i]
            ]
        is_boundary[matches + 1] = False
        is_boundary[
            matches[matches + len(contraction) < len(code_points)] + len(contraction)
        ] = True
    start_mask[is_lead_byte] = is_boundary
    return start_mask


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    token_bytes: RaggedArray
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a ``tokenizers`` JSON file. Raises ``ValueError`` unless it is a plain byte-level BPE tokenizer."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_supported = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        if config["model"]["type"] != "BPE" or config["normalizer"] or not is_supported:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

        token_to_id = config["model"]["vocab"]
        symbols = _byte_symbols()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        left, right, merged = (
            np.array(
                [
                    (token_to_id[a], token_to_id[b], token_to_id[a + b])
                    for a, b in pairs
                ],
                np.int64,
            )
            .reshape(-1, 3)
            .T
        )
        pair_keys, pair_ranks = np.unique((left << 32) | right, return_index=True)
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        symbol_to_byte = {ord(symbol): byte for byte, symbol in enumerate(symbols)}
        id_to_bytes = {
            token_id: token.translate(symbol_to_byte).encode("latin-1")
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in special_ids.items()}
        return cls(
            byte_ids=np.array([token_to_id[symbol] for symbol in symbols], np.int32),
            pair_keys=pair_keys,
            pair_ranks=pair_ranks.astype(np.int32),
            merged_ids=merged.astype(np.int32),
            token_bytes=RaggedArray.of_bytes(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 2)
                ]
            ),
            special_ids=special_ids,
        )

    def _special_spans(self, texts: RaggedArray) -> np.ndarray:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
            or b"(?!)"
        )
        data = texts.values.tobytes()
        offsets = texts.offsets.tolist()
        spans = (
            match.span()
            for start, end in zip(offsets, offsets[1:])
            for match in pattern.finditer(data, start, end)
        )
        return np.array(list(spans), np.int64).reshape(-1, 2).T

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = (symbols[positions].astype(np.int64) << 32) | symbols[next_positions]
        ranks = lookup_sorted(self.pair_keys, self.pair_ranks, keys, _NO_RANK)
        ranks[
            (next_positions == positions)
            | (word_ids[next_positions] != word_ids[positions])
        ] = _NO_RANK
        return ranks

    def _merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply merges in rounds, yielding the word IDs and symbols of words with no mergeable pairs left."""
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(changes(word_ids))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(word_ids)),
            )
            is_active = min_ranks != _NO_RANK
            yield word_ids[~is_active], symbols[~is_active]

            positions = np.flatnonzero(is_active & (ranks == min_ranks))
            # Overlapping identical pairs, as in "aaa", merge left to right.
            positions = positions[
                positions_in_runs(changes(positions - np.arange(len(positions)))) % 2
                == 0
            ]
            symbols[positions] = self.merged_ids[ranks[positions]]
            is_active[positions + 1] = False
            ranks[positions] = ranks[np.maximum(positions - 1, 0)] = -1
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            word_ids = word_ids[remaining]
            ranks = ranks[remaining]
            changed = np.flatnonzero(ranks < 0)
            ranks[changed] = self._ranks(symbols, word_ids, changed)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode each text as token IDs. Special tokens that appear literally in the text map to their own IDs."""
        special_starts, special_ends = self._special_spans(texts)
        is_word_start = _find_word_starts(
            texts.values, np.concatenate([texts.offsets, special_starts, special_ends])
        )
        is_word_start[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        words = split_at_offsets(texts, np.flatnonzero(is_word_start))

        word_bytes = RaggedArray.of_binary(words.distinct)
        special_word_ids = np.unique(
            words.ids.values[np.searchsorted(words.starts, special_starts)]
        )
        word_ids = word_bytes.rows().astype(np.int32)
        is_regular = ~np.isin(word_ids, special_word_ids)
        encoded_parts = [
            (
                special_word_ids,
                np.array(
                    [
                        self.special_ids[word_bytes[word_id].tobytes()]
                        for word_id in special_word_ids
                    ],
                    np.int32,
                ),
            ),
            *self._merge(
                self.byte_ids[word_bytes.values[is_regular]], word_ids[is_regular]
            ),
        ]
        word_ids, symbols = map(np.concatenate, zip(*encoded_parts))
        order = np.argsort(word_ids, kind="stable")
        return words.ids.spelled(
            RaggedArray.grouped(word_ids[order], symbols[order], len(word_bytes))
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row to text. Unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        empty_token_id = len(self.token_bytes) - 1
        valid_ids = np.where(
            (ids.values < 0) | (ids.values > empty_token_id), empty_token_id, ids.values
        )
        text_bytes = RaggedArray(valid_ids, ids.offsets).spelled(self.token_bytes)
        return pa.array(
            [
                text_bytes[row].tobytes().decode(errors="replace")
                for row in range(len(ids))
            ],
            pa.string(),
        )


class ByteBpe:
    """Column functions for the tokenizer at ``path``, whose lookup tables (2 MB for 50,000 tokens) are broadcast.

    Each function works row by row on whole texts of any length, treats null as empty, and uses only its input column.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._vocabulary = broadcast(spark, Vocabulary.load(path))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token IDs, without adding special tokens."""
        vocabulary = self._vocabulary
        return make_text_udf(
            lambda texts: vocabulary.value.encode(texts).to_lists(), "array<int>"
        )(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token IDs to text, including special tokens. Null and unknown IDs are skipped."""
        vocabulary = self._vocabulary

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                values = batch.flatten().fill_null(-1).to_numpy()
                ids = RaggedArray.grouped(
                    batch.value_parent_indices().to_numpy(), values, len(batch)
                )
                for start, stop in iter_chunk_ranges(ids.offsets, CHUNK_BYTES // 4):
                    yield vocabulary.value.decode(ids.slice(start, stop))

        return decode(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text, returning a struct of ``token_ids``, ``ids_sha256`` and ``decoded``.

        The hash is computed over the IDs as 32-bit little-endian integers.
        """
        vocabulary = self._vocabulary

        def round_trip(texts: RaggedArray) -> pa.Array:
            ids = vocabulary.value.encode(texts)
            digests = [
                hashlib.sha256(ids[row].astype("<u4")).hexdigest()
                for row in range(len(ids))
            ]
            return make_struct_array(
                token_ids=ids.to_lists(),
                ids_sha256=pa.array(digests),
                decoded=vocabulary.value.decode(ids),
            )

        return make_text_udf(
            round_trip, "token_ids array<int>, ids_sha256 string, decoded string"
        )(text)
