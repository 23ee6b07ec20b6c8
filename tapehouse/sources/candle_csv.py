"""Candle CSV validation and parsing, and a writer that produces exactly one file per symbol."""

import io
import re
from collections.abc import Iterator
from datetime import datetime
from itertools import chain, groupby
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession

from tapehouse.functions import clock, aliased_columns
from tapehouse.schemas import BAR_VALUE_COLUMNS
from tapehouse.sources.folders import HadoopPath, open_file_system, replacing
from tapehouse.sources.scratch import materialize
from tapehouse.sources.symbol_files import (
    claim_stem,
    file_version,
    list_files,
    estimate_read_partitions,
)

HEADER = b"timestamp,open,high,low,close,volume\n"
BLOCK_BYTES = 4 << 20

_MONTH_DAY_PATTERN = rb"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR_PATTERN = (
    rb"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)
_DATE_PATTERN = rb"(?!0000)(?:\d{4}-(?:%b)|(?:%b)-02-29)" % (
    _MONTH_DAY_PATTERN,
    _LEAP_YEAR_PATTERN,
)
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN
    + rb"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{6}[+-](?:[01]\d|2[0-3])[0-5]\d"
)
_TIMESTAMP_BYTES = 31
_NUMBER_PATTERN = (
    rb"[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN|Infinity|inf)"
)
_DATA_LINES_RE = re.compile(
    rb"(?:%b(?:,(?:%b)?+){%d}(?:\r?\n|\Z))*+"
    % (_TIMESTAMP_PATTERN, _NUMBER_PATTERN, len(BAR_VALUE_COLUMNS))
)

_MANIFEST_SCHEMA = "file_name STRING, symbol STRING, n_lines BIGINT, file_version STRING, last_second BIGINT"
_CHUNK_SCHEMA = "name STRING, symbol STRING, first_time BIGINT, last_time BIGINT, n_lines BIGINT, n_bytes BIGINT, piece BINARY"


class MalformedCsvError(ValueError):
    """Raised when a CSV has an unexpected header or a line that is not a timestamp and five numeric fields."""


def iter_validated_blocks(stream: BinaryIO, n_bytes: int) -> Iterator[bytes]:
    """Validate a candle CSV of size ``n_bytes`` and yield its data lines in newline-terminated blocks of a few MB."""
    if stream.readline(2 * len(HEADER)).rstrip(b"\r\n") != HEADER.rstrip():
        raise MalformedCsvError("unexpected header")
    while block := stream.read(min(n_bytes, BLOCK_BYTES)) + stream.readline():
        if not _DATA_LINES_RE.fullmatch(block):
            raise MalformedCsvError("a line is not a time and five numbers")
        yield block if block.endswith(b"\n") else block + b"\n"


def get_max_timestamp(block: bytes) -> datetime:
    """Return the maximum timestamp in a block from ``iter_validated_blocks``."""
    buffer = np.frombuffer(block, np.uint8)
    line_starts = np.append(0, np.flatnonzero(buffer == ord("\n"))[:-1] + 1)
    timestamps = (
        np.lib.stride_tricks.sliding_window_view(buffer, _TIMESTAMP_BYTES)[line_starts]
        .view(f"S{_TIMESTAMP_BYTES}")
        .ravel()
    )
    return pc.max(
        pa.array(timestamps).cast(pa.string()).cast(pa.timestamp("us", "UTC"))
    ).as_py()


def _parse_blocks(
    blocks: list[tuple[dict, int, bytes]], timestamp_type: pa.DataType
) -> list[pa.RecordBatch]:
    metadata, line_offsets, payloads = zip(*blocks)
    column_types = {
        "ts": timestamp_type,
        **dict.fromkeys(BAR_VALUE_COLUMNS, pa.float64()),
    }
    bars_table = arrow_csv.read_csv(
        pa.BufferReader(b"".join(payloads)),
        arrow_csv.ReadOptions(column_names=list(column_types), use_threads=False),
        convert_options=arrow_csv.ConvertOptions(
            column_types=column_types, null_values=[""]
        ),
    )
    line_counts = np.array([payload.count(b"\n") for payload in payloads])
    block_indices = np.repeat(np.arange(len(payloads)), line_counts)
    line_no = (
        1
        + np.arange(len(bars_table))
        + (line_offsets - (line_counts.cumsum() - line_counts))[block_indices]
    )
    metadata_table = pa.Table.from_pylist(list(metadata)).take(block_indices)
    return pa.table(
        [*metadata_table.columns, line_no, *bars_table.columns],
        [*metadata_table.column_names, "line_no", *column_types],
    ).to_batches()


def parse_files(
    files: Iterator[tuple[dict, Iterator[bytes]]], timestamp_type: pa.DataType
) -> Iterator[pa.RecordBatch]:
    """Parse ``(metadata, validated blocks)`` pairs into record batches of file metadata, ``line_no``, ``ts`` and OHLCV.

    Small files are batched together because parser startup costs more than parsing a hundred lines.
    """
    buffered_blocks, buffered_bytes = [], 0
    for metadata, blocks in files:
        line_offset = 0
        for block in blocks:
            buffered_blocks.append((metadata, line_offset, block))
            line_offset += block.count(b"\n")
            buffered_bytes += len(block)
            if buffered_bytes >= BLOCK_BYTES:
                yield from _parse_blocks(buffered_blocks, timestamp_type)
                buffered_blocks, buffered_bytes = [], 0
    if buffered_blocks:
        yield from _parse_blocks(buffered_blocks, timestamp_type)


class CsvEncoder:
    """Encodes CSV data for storage. This base implementation leaves it unchanged."""

    suffix = ".csv"

    def encode(self, data: bytes) -> bytes:
        """Encode a chunk of CSV data. Encoded chunks must be safe to concatenate."""
        return data

    def opening(self, name: str, n_bytes: int) -> bytes:
        """Return the file header for a CSV whose unencoded size is ``n_bytes``."""
        return b""

    def closing(self, n_bytes: int) -> bytes:
        """Return the file trailer for a CSV whose unencoded size is ``n_bytes``."""
        return b""


def _encode_chunks(bars_df: DataFrame, encoder: CsvEncoder) -> DataFrame:
    """Format and encode bars as sorted CSV chunks, range-partitioned so even a single large symbol runs in parallel."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, symbols, timestamps, lines = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            chunk_starts = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
            chunks = np.split(lines, chunk_starts[1:])
            payloads = ["".join(chunk).encode() for chunk in chunks]
            yield pa.record_batch(
                {
                    "name": pa.array(names[chunk_starts], pa.string()),
                    "symbol": pa.array(symbols[chunk_starts], pa.string()),
                    "first_time": timestamps[chunk_starts],
                    "last_time": np.maximum.reduceat(timestamps, chunk_starts),
                    "n_lines": [len(chunk) for chunk in chunks],
                    "n_bytes": [len(payload) for payload in payloads],
                    "piece": pa.array(
                        [encoder.encode(payload) for payload in payloads], pa.binary()
                    ),
                }
            )

    field_exprs = ", ".join(
        [
            clock.format_archive_time("ts"),
            *(f"coalesce(string({column}), '')" for column in BAR_VALUE_COLUMNS),
        ]
    )
    return (
        bars_df.repartitionByRange("symbol", "ts")
        .sortWithinPartitions("symbol", "ts", *BAR_VALUE_COLUMNS)
        .selectExpr(
            "name",
            "symbol",
            "unix_micros(ts) AS time",
            rf"concat_ws(',', {field_exprs}) || '\n' AS line",
        )
        .mapInArrow(encode_partition, _CHUNK_SCHEMA)
    )


def write_files(
    bars_df: DataFrame, output_dir: str, stem_expr: str, encoder: CsvEncoder
) -> DataFrame:
    """Write one time-sorted file per symbol, named by the SQL expression ``stem_expr``, overwriting any existing file.

    Each file must be written by a single task, but that task only concatenates pre-encoded chunks. Names that are
    invalid or shared by several symbols are replaced with a fallback. Returns a manifest of ``file_name``, ``symbol``,
    ``n_lines``, ``file_version`` and ``last_second`` (the Unix timestamp of the last line).
    """
    output_path = HadoopPath(bars_df.sparkSession, output_dir)
    output_path.create()
    uri = output_path.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_file_system(uri)
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_metadata, chunks in groupby(rows, lambda row: row["file"]):
            preferred_stem, symbol, n_lines, n_bytes, last_time = file_metadata.values()
            stem = claim_stem(fs, root, symbol, preferred_stem, encoder.suffix)
            file_name = stem + encoder.suffix
            with replacing(fs, f"{root}/{file_name}") as output:
                output.write(encoder.opening(stem, n_bytes) + encoder.encode(HEADER))
                output.writelines(row["piece"] for row in chunks)
                output.write(encoder.closing(n_bytes))
            yield pa.record_batch(
                {
                    "file_name": [file_name],
                    "symbol": [symbol],
                    "n_lines": [n_lines],
                    "file_version": [
                        file_version(fs.get_file_info(f"{root}/{file_name}"))
                    ],
                    "last_second": [last_time // 1_000_000],
                }
            )

    name_window = "OVER (PARTITION BY name)"
    file_window = "OVER (PARTITION BY name, symbol)"
    file_stats_exprs = f"sum(n_lines) {file_window}, sum(n_bytes) {file_window} + {len(HEADER)}, max(last_time) {file_window}"
    manifest_df = (
        _encode_chunks(
            bars_df.select(
                "symbol", "ts", *BAR_VALUE_COLUMNS, *aliased_columns(name=stem_expr)
            ),
            encoder,
        )
        .select(
            "*",
            *aliased_columns(
                own_name=f"if(min(symbol) {name_window} = max(symbol) {name_window}, name, NULL)"
            ),
        )
        .select(
            "*", *aliased_columns(file=f"struct(own_name, symbol, {file_stats_exprs})")
        )
        .sortWithinPartitions("name", "symbol", "first_time", "last_time")
        .select("file", "piece")
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    return materialize(manifest_df, "manifest")


def write_plain_csv(bars_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one uncompressed CSV per symbol, named by the URL-encoded symbol or a fallback if that is too long."""
    return write_files(bars_df, output_dir, "url_encode(symbol)", CsvEncoder())


def read_plain_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory written by ``write_plain_csv`` as ``symbol, line_no, time_text`` and the OHLCV columns."""
    uri = HadoopPath(spark, input_dir).uri()

    def open_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, Iterator[bytes]]]:
        fs, root = open_file_system(uri)
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            with io.BufferedReader(
                fs.open_input_file(f"{root}/{file['path']}")
            ) as stream:
                yield {"symbol": file["symbol"]}, iter_validated_blocks(
                    stream, file["n_bytes"]
                )

    files_df = list_files(spark, input_dir, [""], CsvEncoder.suffix)
    symbol_expr = f"coalesce(symbol, url_decode(left(path, length(path) - {len(CsvEncoder.suffix)})))"
    schema = f"symbol STRING, line_no BIGINT, ts STRING, {', '.join(f'{column} DOUBLE' for column in BAR_VALUE_COLUMNS)}"
    return (
        files_df.select("path", "n_bytes", *aliased_columns(symbol=symbol_expr))
        .repartition(estimate_read_partitions(files_df), "path")
        .mapInArrow(
            lambda batches: parse_files(open_files(batches), pa.string()), schema
        )
        .withColumnRenamed("ts", "time_text")
    )
