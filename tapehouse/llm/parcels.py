"""Bulk shuffle of NumPy records, and corpus-wide key counting built on it.

With one Spark row per word, row overhead would exceed the payload. Instead, all records from one task to one target
are serialized into a single row, a packet, and Spark groups the packets by target. Packets get smaller as the number
of targets grows. Small packets are sliced from one buffer by offsets, so the work done in Python depends only on the
number of bytes in a task.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tapehouse.llm.arrays import (
    RaggedArray,
    assign_buckets,
    changes,
    lengths_to_offsets,
    concat_ranges,
)
from tapehouse.llm.staging import estimate_num_partitions, total_text_bytes

PACKET_SCHEMA = "target int, sender int, payload binary, is_compressed boolean"
BLOCK_BYTES = 4 << 20

# For smaller packets, the overhead of the compression call outweighs the savings.
_MIN_COMPRESSION_BYTES = 512
_TAG_COUNT_DTYPE = np.dtype([("tag", "<u4"), ("count", "<u4")])
_COUNT_DTYPE = np.dtype("<u4")


def records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from ``fields``, taking its length from the first field."""
    result = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def pack(data: np.ndarray, targets: np.ndarray, sender: int = 0) -> pa.Table:
    """Serialize records into one packet per target, preserving their order.

    Large packets are byte-transposed so that they compress better.
    """
    order = stable_order(targets)
    targets = targets[order]
    rows = data.view(np.uint8).reshape(-1, data.itemsize).take(order, axis=0)
    starts = np.flatnonzero(changes(targets))
    lengths = np.diff(starts, append=len(targets))
    is_large = lengths * data.itemsize >= _MIN_COMPRESSION_BYTES
    compressor = zstandard.ZstdCompressor(level=1)
    compressed = [
        compressor.compress(rows[start : start + n].T.tobytes())
        for start, n in zip(starts[is_large], lengths[is_large])
    ]
    raw_bytes = rows.compress(~is_large.repeat(lengths), axis=0).ravel()
    uncompressed = RaggedArray(
        raw_bytes, lengths_to_offsets(lengths[~is_large]) * data.itemsize
    )
    return pa.table(
        {
            "target": targets[np.append(starts[is_large], starts[~is_large])].astype(
                np.int32
            ),
            "sender": np.full(len(starts), sender, np.int32),
            "payload": pa.concat_arrays(
                [pa.array(compressed, pa.binary()), uncompressed.to_binary()]
            ),
            "is_compressed": np.arange(len(starts)) < len(compressed),
        }
    )


def stable_order(targets: np.ndarray) -> np.ndarray:
    """Return the stable argsort that ``pack`` uses to order records. Its cost is independent of the target count."""
    return (
        np.sort(targets.astype(np.int64) << 32 | np.arange(len(targets))) & 0xFFFFFFFF
    )


def pack_by_hash(
    data: np.ndarray, hashes: np.ndarray, n_targets: int, sender: int = 0
) -> pa.Table:
    """Partition records across ``n_targets`` by hash and ``pack`` them. Sorted hashes map to ascending targets."""
    return pack(data, assign_buckets(hashes, n_targets), sender)


def receive(packets: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a target's packets into its records and each record's sender, ordered by sender, then send order."""
    packets = packets.sort_by("sender")
    is_compressed = packets["is_compressed"].to_numpy().astype(bool)
    decompressor = zstandard.ZstdDecompressor()
    compressed, uncompressed = (
        RaggedArray.of_binary(packets["payload"].filter(mask))
        for mask in (is_compressed, ~is_compressed)
    )
    decompressed = [
        np.frombuffer(decompressor.decompress(compressed[row]), np.uint8)
        for row in range(len(compressed))
    ]
    lengths = np.empty(len(packets), np.int64)
    lengths[is_compressed], lengths[~is_compressed] = [
        len(payload) for payload in decompressed
    ], uncompressed.lengths
    lengths //= dtype.itemsize
    starts = lengths_to_offsets(lengths)[:-1]
    rows = np.empty((lengths.sum(), dtype.itemsize), np.uint8)
    rows[concat_ranges(starts[~is_compressed], lengths[~is_compressed])] = (
        uncompressed.values.reshape(-1, dtype.itemsize)
    )
    for start, n, payload in zip(
        starts[is_compressed], lengths[is_compressed], decompressed
    ):
        rows[start : start + n] = payload.reshape(dtype.itemsize, -1).T
    return rows.reshape(-1).view(dtype), np.repeat(
        packets["sender"].to_numpy(), lengths
    )


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    ).combine_chunks()


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents hash-partitioned by id into blocks of roughly equal size, to which results can be routed back.

    Spark shuffles the texts only once, however often a plan reads the blocks. Callbacks always see a block's rows in
    the same order: by id with nulls last, then by text with null treated as empty.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Self:
        """Measure the total text size of ``docs`` and assign each document to a block."""
        n_blocks = estimate_num_partitions(docs, total_text_bytes(docs), block_bytes)
        block_expr = f"cast(pmod(xxhash64(doc_id, if(doc_id IS NULL, text, NULL)), {n_blocks}) AS int) AS block"
        text_expr = "cast(coalesce(text, '') AS binary) AS text"
        return cls(
            docs.selectExpr(block_expr, "cast(doc_id AS bigint) AS doc_id", text_expr),
            n_blocks,
        )

    def visit(
        self,
        packets: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each block's id, its documents and the packets addressed to it."""

        def process_block(key, docs, block_packets):
            return func(key[0].as_py(), _sort_documents(docs), block_packets)

        return (
            self.rows.groupBy("block")
            .cogroup(packets.groupBy("target"))
            .applyInArrow(process_block, schema)
        )

    def tally(
        self, count_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Return packets that give each block the corpus-wide counts of its keys. Decode them with ``totals``.

        ``count_keys`` returns a block's sorted, distinct 64-bit hashes and their counts, so even the most frequent key
        costs only one record per block. Keys are truncated for the shuffle, so collisions may make a total too high,
        but never too low. Every block receives the same total for the same key.
        """
        n_blocks = self.count

        def count_block(key, docs):
            keys, counts = count_keys(_sort_documents(docs))
            partial_counts = records(
                _TAG_COUNT_DTYPE, tag=keys.astype(np.uint32), count=counts
            )
            return pack_by_hash(partial_counts, keys, n_blocks, key[0].as_py())

        def sum_counts(key, packets):
            partial_counts, senders = receive(packets, _TAG_COUNT_DTYPE)
            group_indices = np.unique(partial_counts["tag"], return_inverse=True)[1]
            sums = (
                np.bincount(group_indices, partial_counts["count"])
                .clip(max=np.iinfo(_COUNT_DTYPE).max)
                .astype(_COUNT_DTYPE)
            )
            return pack(sums[group_indices], senders, key[0].as_py())

        count_packets = self.rows.groupBy("block").applyInArrow(
            count_block, PACKET_SCHEMA
        )
        return count_packets.groupBy("target").applyInArrow(sum_counts, PACKET_SCHEMA)


def totals(packets: pa.Table) -> np.ndarray:
    """Decode the corpus-wide counts that ``DocumentBlocks.tally`` sent to one block, in the order of its keys."""
    return receive(packets, _COUNT_DTYPE)[0]
