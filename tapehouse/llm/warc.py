"""Read and write web pages as WARC 1.1 archives compressed with a Zstandard dictionary (``.warc.zst``).

Each record is a separate frame, which allows random access by offset. The dictionary is trained on a sample of the
records and stored once per file, in a leading skippable frame. Payloads are deduplicated: a shared payload is stored
once and the other pages get revisit records. The ``index`` Parquet table in the same folder is written last.
"""

import io
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import count

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tapehouse.functions import aliased_columns, quoted
from tapehouse.llm.arrays import RaggedArray
from tapehouse.llm.staging import stage
from tapehouse.llm.words import CHUNK_BYTES
from tapehouse.operators.joins import lookup_join
from tapehouse.sources.folders import HadoopPath, open_file_system, replacing
from tapehouse.sources.scratch import temporary_copies, write_and_read

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
# The dictionary is trained on the prefixes of at most this many records. It affects only the compression ratio.
SAMPLE_RECORDS = 1000
_SAMPLE_BYTES = 16 << 10
_DICTIONARY_BYTES = 110 << 10
_MIN_SAMPLES = 32
_ENTRIES_PER_BATCH = 10_000

_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
_HTTP_HEADER = r"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maps each output column to the header field it is read from. Page-ID is an extension field.
_FIELDS = {
    "page_id": "page-id",
    "url": "warc-target-uri",
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_id": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}


def _record_id(page_id: str, digest: str, date: str) -> str:
    """Return a SQL expression for a name-based UUID, so a revisit can derive its response's id without a lookup."""
    name_hash = f"sha1(concat_ws(' ', {date}, {page_id}, {digest}))"
    return f"regexp_replace({name_hash}, '^(.{{8}})(.{{4}}).(...).(...)(.{{12}}).*', '<urn:uuid:$1-$2-5$3-8$4-$5>')"


def _build_records(
    pages: DataFrame,
    date: str,
    record_type: str,
    payload: str,
    extra_fields: dict[str, str],
) -> DataFrame:
    """Build ``page_id, record`` rows from ``page_id, url, digest, n_bytes``. Null header fields are omitted."""
    http_header = rf"concat('{_HTTP_HEADER}Content-Length: ', n_bytes, '\r\n\r\n')"
    fields = {
        "WARC-Type": quoted(record_type),
        "WARC-Record-ID": _record_id("page_id", "digest", date),
        "WARC-Date": date,
        "WARC-Target-URI": r"replace(replace(url, '\r', '%0D'), '\n', '%0A')",
        "WARC-Payload-Digest": "concat('sha1:', digest)",
        **extra_fields,
        "Page-ID": "page_id",
        "Content-Type": "'application/http;msgtype=response'",
        "Content-Length": f"length({http_header}) + octet_length({payload})",
    }
    header_lines = ", ".join(
        f"concat('{name}: ', {value})" for name, value in fields.items()
    )
    record = rf"concat(concat_ws('\r\n', 'WARC/1.1', {header_lines}), '\r\n\r\n', {http_header}, {payload}, '\r\n\r\n')"
    return pages.selectExpr("page_id", f"cast({record} AS binary) AS record")


def _find_revisits(page_metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages whose payload duplicates another page's, with that page's id as ``original``."""
    candidates = page_metadata.filter(f"n_bytes >= {min_bytes}")
    duplicates = (
        candidates.groupBy("fingerprint")
        .agg(*aliased_columns(original="max(page_id)", n_pages="count(*)"))
        .filter("n_pages > 1")
    )
    return lookup_join(candidates, duplicates, ["fingerprint"], "inner").filter(
        "NOT page_id <=> original"
    )


def _train_dictionary(records: DataFrame, n_records: int, sample_records: int) -> bytes:
    sampled = records.filter(
        f"pmod(xxhash64(page_id), {max(n_records // sample_records, 1)}) = 0"
    )
    sample_table = (
        sampled.selectExpr(f"substring(record, 1, {_SAMPLE_BYTES})")
        .limit(sample_records)
        .toArrow()
    )
    prefixes = sorted(sample_table.column(0).to_pylist()) or [
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ]
    training_samples = prefixes * -(-_MIN_SAMPLES // len(prefixes))
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, training_samples, k=200, d=8
    ).as_bytes()


def _write_files(
    records: DataFrame, root_uri: str, dictionary: bytes, file_bytes: int
) -> DataFrame:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        frames = (
            (page_id, compressor.compress(record_bytes[row]))
            for batch in batches
            for record_bytes in [RaggedArray.of_binary(batch["record"])]
            for row, page_id in enumerate(batch["page_id"].to_pylist())
        )
        index_schema = pa.schema(
            {
                "page_id": pa.int64(),
                "file": pa.string(),
                "offset": pa.int64(),
                "length": pa.int64(),
            }
        )
        for file_index, pending in zip(count(), frames):
            file_name = (
                f"{TaskContext.get().partitionId():08d}-{file_index:05d}.warc.zst"
            )
            entries = []
            with replacing(*open_file_system(f"{root_uri}/{file_name}")) as output:
                offset = output.write(
                    struct.pack(
                        _FRAME_HEADER_FORMAT, _DICTIONARY_FRAME_MAGIC, len(dictionary)
                    )
                    + dictionary
                )
                while pending:
                    page_id, frame = pending
                    entries.append(
                        {
                            "page_id": page_id,
                            "file": file_name,
                            "offset": offset,
                            "length": len(frame),
                        }
                    )
                    offset += output.write(frame)
                    if len(entries) == _ENTRIES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(entries, index_schema)
                        entries = []
                    pending = next(frames, None) if offset < file_bytes else None
            yield pa.RecordBatch.from_pylist(entries, index_schema)

    # Sort deterministically so that a retried task writes identical files.
    sorted_records = records.sortWithinPartitions("page_id", "record")
    return sorted_records.mapInArrow(
        write_partition, "page_id bigint, file string, offset bigint, length bigint"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    sample_records: int = SAMPLE_RECORDS,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` to ``folder``, which must be empty or not exist.

    Returns the index: ``page_id, file, offset, length``. The payload is the UTF-8 HTML, with null treated as empty.
    Among identical payloads of at least ``min_revisit_bytes``, rows with the largest id become responses and the rest
    become revisits; a null id sorts lowest. A null id or URL omits that header field, and line breaks in a URL are
    percent-encoded. Pages are never truncated, and other columns are ignored.
    """
    output_dir = HadoopPath(pages.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty.")
    output_dir.create()
    date = quoted(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    payloads = pages.selectExpr(
        "cast(page_id AS bigint) AS page_id", "url", "coalesce(html, '') AS html"
    )
    hashed_pages = payloads.select(
        "*", *aliased_columns(digest="sha1(html)", n_bytes="octet_length(html)")
    )

    with temporary_copies():
        # SHA-1 is the conventional WARC digest, but it is not collision resistant, so deduplicate on SHA-256.
        page_metadata = stage(
            hashed_pages.select(
                "*", *aliased_columns(fingerprint="unhex(sha2(html, 256))")
            ).drop("html"),
            "payloads",
        )
        revisits = stage(_find_revisits(page_metadata, min_revisit_bytes), "revisits")
        responses = lookup_join(
            hashed_pages,
            revisits.select("page_id", "digest"),
            ["page_id", "digest"],
            "left_anti",
        )
        revisit_fields = {
            "WARC-Profile": quoted(_REVISIT_PROFILE),
            "WARC-Refers-To": _record_id("original", "digest", date),
        }
        records = _build_records(responses, date, "response", "html", {}).union(
            _build_records(revisits, date, "revisit", "''", revisit_fields)
        )
        training_records = _build_records(hashed_pages, date, "response", "html", {})
        dictionary = _train_dictionary(
            training_records, page_metadata.count(), sample_records
        )
        return write_and_read(
            _write_files(records, output_dir.uri(), dictionary, file_bytes),
            f"{folder}/index",
        )


def _load_decompressor(source: pa.NativeFile) -> zstandard.ZstdDecompressor:
    """Create a decompressor using the file's leading dictionary, if any, and position ``source`` at the first record."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, source.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != _DICTIONARY_FRAME_MAGIC:
        source.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = source.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    while version := stream.readline():
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line.decode(errors="replace").partition(":"))
        fields = {
            name.lower(): value.strip(" \t\r\n") for name, _, value in header_lines
        }
        block = stream.read(int(fields.get("content-length", 0)))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError("A WARC record is damaged or cut short.")
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(b"\r\n\r\n")[2] if is_http else block
        yield {column: fields.get(field) for column, field in _FIELDS.items()} | {
            "payload": payload
        }


def read_record(uri: str, offset: int, length: int) -> dict:
    """Read a single record by its indexed offset and length, without scanning the file."""
    filesystem, path = open_file_system(uri)
    with filesystem.open_input_file(path) as source:
        return next(
            _parse_records(
                io.BytesIO(
                    _load_decompressor(source).decompress(
                        source.read_at(length, offset)
                    )
                )
            )
        )


def _read_file(uri: str, n_records: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(dict.fromkeys(_FIELDS, pa.string()) | {"payload": pa.binary()})
    filesystem, path = open_file_system(uri)
    with filesystem.open_input_file(path) as source:
        buffer, buffered_bytes = [], 0
        for record in _parse_records(
            io.BufferedReader(
                _load_decompressor(source).stream_reader(
                    source, read_across_frames=True
                )
            )
        ):
            buffer.append(record)
            n_records -= 1
            buffered_bytes += len(record["payload"]) + 256
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        if n_records:
            raise ValueError(f"{uri} does not hold the records that its index lists.")
        yield pa.RecordBatch.from_pylist(buffer, schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records in ``folder`` as the ``_FIELDS`` columns plus ``payload``, which is empty for revisits."""
    root_uri = HadoopPath(spark, folder).uri()
    files = stage(
        spark.read.schema("file string")
        .parquet(f"{folder}/index")
        .groupBy("file")
        .count(),
        "archives",
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from _read_file(f"{root_uri}/{entry['file']}", entry["count"])

    schema = "".join(f"{column} string, " for column in _FIELDS) + "payload binary"
    records = files.repartitionByRange(max(files.count(), 1), "file").mapInArrow(
        read_partition, schema
    )
    return records.withColumn("page_id", records.page_id.cast("bigint"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, url`` for each record.

    Size and SHA-1 are computed from the stored payload. A revisit inherits them from its response, whose page id is
    ``refers_to``; all three are null if that response is missing.
    """
    payload_stats = aliased_columns(
        payload_bytes="cast(octet_length(payload) AS bigint)",
        payload_digest="sha1(payload)",
    )
    record_metadata = stage(
        records.select("*", *payload_stats).drop("payload", "stated_digest"), "records"
    )
    non_revisits = record_metadata.filter("record_type != 'revisit'")
    originals = non_revisits.select(
        "payload_bytes",
        "payload_digest",
        *aliased_columns(refers_to_id="record_id", refers_to="page_id"),
    )
    revisits = record_metadata.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = lookup_join(
        revisits, originals.distinct(), ["refers_to_id"]
    ).unionByName(non_revisits, allowMissingColumns=True)
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
