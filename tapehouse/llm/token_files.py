"""Store a tokenized corpus as compact binary files, sorted by ascending ``doc_id``.

Token ids are replaced by their corpus frequency rank and encoded with ``stream_vbyte``, so the 256 most frequent tokens
take one data byte. All numbers are little-endian. Each file is self-contained:

    file   "TOKRANK1", u32 n_ranks, u32 id of each rank, blocks
    block  u64 n_docs, n_tokens, n_data_bytes; (i64 doc_id, u8 has_id, u32 n_tokens) per document; control; data

The ``manifest`` Parquet table in the same folder is written last. It lists each file and its token offset in the corpus.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm.arrays import RaggedArray, lengths_to_offsets, iter_chunk_ranges
from tapehouse.llm.parcels import records
from tapehouse.llm.staging import (
    broadcast,
    estimate_num_partitions,
    stage,
    total_text_bytes,
)
from tapehouse.llm.stream_vbyte import count_control_bytes, decode, encode
from tapehouse.llm.word_encoder import WordEncoder
from tapehouse.llm.words import CHUNK_BYTES
from tapehouse.sources.folders import HadoopPath, open_file_system, replacing
from tapehouse.sources.scratch import new_scratch_path, temporary_copies, write_and_read

FILE_TOKENS = 1 << 28
TASK_BYTES = 32 << 20

_MAGIC = b"TOKRANK1"
_FILE_HEADER_FORMAT = "<8sI"
_BLOCK_HEADER_FORMAT = "<3Q"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_STAGED_FILES_SCHEMA = (
    "file string, part int, n_docs bigint, n_tokens bigint, id_counts array<bigint>"
)

# Metadata for a run of consecutive documents, and their concatenated token ids.
Block = tuple[np.ndarray, np.ndarray]


def write_file(uri: str, blocks: Iterable[Block], ids_by_rank: np.ndarray) -> None:
    """Write one token file atomically."""
    ranks = np.argsort(ids_by_rank).astype(np.uint32)
    with replacing(*open_file_system(uri)) as output:
        output.write(
            struct.pack(_FILE_HEADER_FORMAT, _MAGIC, len(ranks))
            + ids_by_rank.astype("<u4").tobytes()
        )
        for documents, ids in blocks:
            control, data = encode(ranks.take(ids))
            output.write(
                struct.pack(_BLOCK_HEADER_FORMAT, len(documents), len(ids), len(data))
                + documents.tobytes()
                + control
            )
            output.write(data)


def read_file(uri: str) -> Iterator[Block]:
    """Yield the blocks of one token file. Raises ``ValueError`` if it is truncated or is not a token file."""
    filesystem, path = open_file_system(uri)
    with filesystem.open_input_file(path) as source:

        def read_exact(n_bytes: int) -> bytes:
            if n_bytes > source.size() - source.tell():
                raise ValueError(f"{uri} is cut short.")
            return source.read(n_bytes)

        magic, n_ranks = struct.unpack(
            _FILE_HEADER_FORMAT, read_exact(struct.calcsize(_FILE_HEADER_FORMAT))
        )
        if magic != _MAGIC:
            raise ValueError(f"{uri} is not a token file.")
        ids_by_rank = np.frombuffer(read_exact(4 * n_ranks), "<u4")
        while source.tell() < source.size():
            n_docs, n_tokens, n_data_bytes = struct.unpack(
                _BLOCK_HEADER_FORMAT, read_exact(struct.calcsize(_BLOCK_HEADER_FORMAT))
            )
            documents = np.frombuffer(
                read_exact(n_docs * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE
            )
            yield documents, ids_by_rank.take(
                decode(
                    read_exact(count_control_bytes(n_tokens)),
                    read_exact(n_data_bytes),
                    n_tokens,
                )
            )


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], encoder: WordEncoder, eos_id: int
) -> Iterator[Block]:
    for batch in batches:
        texts = RaggedArray.of_binary(batch["text"])
        for start, stop in iter_chunk_ranges(texts.offsets, CHUNK_BYTES):
            ids = encoder.encode(texts.slice(start, stop))
            doc_ids = batch["doc_id"][start:stop]
            documents = records(
                _DOCUMENT_DTYPE, doc_id=doc_ids.fill_null(0), has_id=doc_ids.is_valid()
            )
            documents["n_tokens"] = ids.lengths + 1
            yield documents, np.insert(ids.values, ids.offsets[1:], eos_id)


def _vocab_size(encoder: Broadcast, eos_id: int) -> int:
    return max(encoder.value.n_ids, eos_id + 1)


def _write_staged_files(
    sorted_docs: DataFrame,
    folder: str,
    encoder: Broadcast,
    eos_id: int,
    file_tokens: int,
) -> DataFrame:
    """Encode each partition into staging files of unranked token ids, counting id frequencies in the same pass."""
    vocab_size = _vocab_size(encoder, eos_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        blocks = _encode_blocks(batches, encoder.value, eos_id)

        def iter_file_blocks(block: Block | None, file_stats: dict) -> Iterator[Block]:
            while block:
                yield block
                file_stats["n_docs"] += len(block[0])
                file_stats["n_tokens"] += len(block[1])
                file_stats["id_counts"] += np.bincount(block[1], minlength=vocab_size)
                block = (
                    next(blocks, None) if file_stats["n_tokens"] < file_tokens else None
                )

        for file_index, first_block in zip(count(), blocks):
            file_stats = {
                "file": f"{partition_id:08d}-{file_index:05d}.tok",
                "part": partition_id,
                "n_docs": 0,
                "n_tokens": 0,
                "id_counts": 0,
            }
            write_file(
                f"{folder}/{file_stats['file']}",
                iter_file_blocks(first_block, file_stats),
                np.arange(vocab_size),
            )
            yield pa.RecordBatch.from_pylist(
                [file_stats | {"part": np.int32(partition_id)}]
            )

    return stage(
        sorted_docs.mapInArrow(write_partition, _STAGED_FILES_SCHEMA), "token-drafts"
    )


def _rank_ids_by_frequency(staged_files: DataFrame, vocab_size: int) -> np.ndarray:
    """Return all vocabulary ids by descending frequency, breaking ties by ascending id."""

    def sum_id_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += (
                batch["id_counts"]
                .flatten()
                .to_numpy()
                .reshape(-1, vocab_size)
                .sum(axis=0)
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    frequencies = (
        staged_files.select("id_counts")
        .mapInArrow(sum_id_counts, "id bigint, n bigint")
        .groupBy("id")
        .agg(F.sum("n"))
        .toArrow()
    )
    return np.argsort(
        -np.bincount(
            *(column.to_numpy() for column in frequencies.columns), minlength=vocab_size
        ),
        stable=True,
    )


def _with_start_offsets(files: DataFrame) -> DataFrame:
    """Add ``start``, each file's global token offset. The single-task window sees only one row per partition."""
    partition_totals = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    partition_offsets = partition_totals.selectExpr(
        "part", "sum(n) OVER (ORDER BY part) - n AS before"
    )
    start_expr = "before + sum(n_tokens) OVER (PARTITION BY part ORDER BY file) - n_tokens AS start"
    return files.join(partition_offsets, "part").selectExpr(
        "file", start_expr, "n_docs", "n_tokens"
    )


def _repartition_by_file(files: DataFrame) -> DataFrame:
    return files.repartitionByRange(max(files.count(), 1), "file")


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and write the corpus to ``folder``, which must be empty or not exist.

    Returns the manifest: ``file, start, n_docs, n_tokens``. A null or empty text produces only ``eos_id``. Rows with a
    null ``doc_id`` sort first, and rows with duplicate ids are all written, ordered by text. Empty input writes no
    token files. Texts are never truncated, and other columns are ignored.
    """
    spark = docs.sparkSession
    output_dir = HadoopPath(spark, folder)
    staging_dir = HadoopPath(spark, new_scratch_path(spark, "unranked-tokens"))
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty.")
    output_dir.create()
    staging_dir.create()
    output_uri = output_dir.uri()
    staging_uri = staging_dir.uri()

    texts = docs.selectExpr(
        "cast(doc_id AS bigint) AS doc_id", "make_valid_utf8(text) AS text"
    )
    partitioned = texts.repartitionByRange(
        estimate_num_partitions(docs, total_text_bytes(docs), TASK_BYTES), "doc_id"
    )
    encoder = broadcast(spark, WordEncoder(tokenizer_path))
    with temporary_copies():
        staged_files = _write_staged_files(
            partitioned.sortWithinPartitions("doc_id", "text"),
            staging_uri,
            encoder,
            eos_id,
            file_tokens,
        )
        ids_by_rank = _rank_ids_by_frequency(staged_files, _vocab_size(encoder, eos_id))
        files = stage(_with_start_offsets(staged_files), "token-files")

        def write_ranked_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for file_name in batch["file"].to_pylist():
                    write_file(
                        f"{output_uri}/{file_name}",
                        read_file(f"{staging_uri}/{file_name}"),
                        ids_by_rank,
                    )
                yield batch

        manifest = write_and_read(
            _repartition_by_file(files).mapInArrow(write_ranked_files, files.schema),
            f"{folder}/manifest",
        )
    staging_dir.remove()
    return manifest


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_tokens``, one row per document: ``doc_id, start, n_tokens, ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit integers, readable
    with ``numpy.frombuffer``.
    """
    root_uri = HadoopPath(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            block_start = entry["start"]
            for documents, flat_ids in read_file(f"{root_uri}/{entry['file']}"):
                ids = RaggedArray(flat_ids, lengths_to_offsets(documents["n_tokens"]))
                doc_ids = pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                )
                doc_starts = block_start + ids.offsets[:-1]
                packed_ids = ids.to_binary()
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": doc_starts,
                        "n_tokens": ids.lengths,
                        "ids": packed_ids,
                    }
                )
                block_start += len(flat_ids)

    manifest = spark.read.schema("file string, start bigint").parquet(
        f"{folder}/manifest"
    )
    return _repartition_by_file(manifest).mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
