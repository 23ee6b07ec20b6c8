"""Split batches of UTF-8 texts into words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from tapehouse.llm.arrays import RaggedArray, lengths_to_offsets, iter_chunk_ranges

# Bytes of text a task processes per chunk. Intermediate arrays are roughly 20x this size.
CHUNK_BYTES = 2 << 20


def byte_class(predicate: Callable[[bytes], bool]) -> bytes:
    """Build a 256-entry lookup table marking the byte values that satisfy ``predicate``."""
    return bytes(predicate(bytes([value])) for value in range(256))


NOT_SPACE = byte_class(lambda byte: not byte.isspace())
ALPHANUMERIC = byte_class(lambda byte: byte.isalnum() or not byte.isascii())


def in_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a ``byte_class``."""
    return np.frombuffer(data.tobytes().translate(table), bool)


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    """Lowercase ASCII letters, preserving byte offsets."""
    return RaggedArray(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of each text: indices into ``distinct``, and byte offsets in the concatenated texts."""

    ids: RaggedArray
    distinct: pa.Array
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches and processes."""
        return hash_array(
            self.distinct.to_numpy(zero_copy_only=False), categorize=False
        )


def _dictionary_encode_words(
    texts: RaggedArray, word_data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Words:
    encoded = (
        RaggedArray(word_data, lengths_to_offsets(ends - starts))
        .to_binary()
        .dictionary_encode()
    )
    ids = RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(starts, texts.offsets)
    )
    return Words(ids, encoded.dictionary, starts, ends)


def split_words(
    texts: RaggedArray, word_bytes: bytes = NOT_SPACE, cuts: np.ndarray | None = None
) -> Words:
    """Split texts into maximal runs of ``word_bytes``, also splitting before each offset in ``cuts``."""
    is_word_byte = in_byte_class(texts.values, word_bytes)
    is_boundary = np.ones(len(is_word_byte) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[texts.offsets] = True
    if cuts is not None:
        is_boundary[cuts] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
    return _dictionary_encode_words(texts, texts.values[is_word_byte], starts, ends)


def split_at_offsets(texts: RaggedArray, starts: np.ndarray) -> Words:
    """Split texts at the ``starts`` offsets into contiguous spans that cover every byte."""
    return _dictionary_encode_words(
        texts, texts.values, starts, np.append(starts, len(texts.values))[1:]
    )


def make_text_udf(
    func: Callable[[RaggedArray], pa.Array], schema: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to bounded chunks of valid UTF-8 texts, treating null as empty."""

    @F.arrow_udf(schema)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = RaggedArray.of_binary(batch)
            for start, stop in iter_chunk_ranges(texts.offsets, CHUNK_BYTES):
                yield func(texts.slice(start, stop))

    return lambda text: apply_in_chunks(F.make_valid_utf8(text))
