"""Naming and discovery of per-symbol files. File names are never collected to the driver.

If a symbol's default stem is not a valid file name or collides with another symbol's, its SHA-256 hash is used as a
fallback stem. The sidecar file ``FALLBACK_STEM.symbol`` records the original symbol.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from tapehouse.sources.folders import HadoopPath, open_file_system, replacing
from tapehouse.sources.scratch import materialize

MAX_STEM_BYTES = 240
_SIDECAR_SUFFIX = ".symbol"
_BYTES_PER_TASK = 16 << 20
_FILE_OPEN_COST_BYTES = 16 << 10
_FILES_PER_BATCH = 10_000
_FILE_LIST_SCHEMA = "path STRING, file_version STRING, symbol STRING, n_bytes BIGINT"
_FILE_LIST_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("path", "file_version", "symbol"), pa.string())
    | {"n_bytes": pa.int64()}
)


def make_fallback_stem(symbol: str) -> str:
    """Return the symbol's SHA-256 hex digest, a valid and unique file stem for any symbol."""
    return hashlib.sha256(symbol.encode()).hexdigest()


def fits(stem: str) -> bool:
    """Return whether ``stem`` is a valid file stem."""
    return 0 < len(stem.encode()) <= MAX_STEM_BYTES and not re.search("[/\0]", stem)


def claim_stem(
    fs: arrow_fs.FileSystem,
    directory: str,
    symbol: str,
    default_stem: str | None,
    suffix: str,
) -> str:
    """Return the stem for a symbol's file, writing a sidecar for a fallback stem. An existing fallback is reused."""
    fallback_stem = make_fallback_stem(symbol)
    if (
        default_stem is not None
        and fits(default_stem)
        and not fs.get_file_info(f"{directory}/{fallback_stem}{suffix}").is_file
    ):
        return default_stem
    with replacing(fs, f"{directory}/{fallback_stem}{_SIDECAR_SUFFIX}") as sidecar_file:
        sidecar_file.write(symbol.encode())
    return fallback_stem


def file_version(file_info: arrow_fs.FileInfo) -> str:
    """Return a version string of the file's size and modification time, which changes when the file is rewritten."""
    return f"{file_info.size}:{file_info.mtime_ns}"


def _build_file_record(
    file_info: arrow_fs.FileInfo, prefix: str, symbol: str | None
) -> dict:
    path = prefix + file_info.base_name
    return {
        "path": path,
        "file_version": file_version(file_info),
        "symbol": symbol,
        "n_bytes": file_info.size,
    }


def _iter_file_records(uri: str, prefix: str, suffix: str) -> Iterator[dict]:
    fs, root = open_file_system(uri)
    file_infos = fs.get_file_info(
        arrow_fs.FileSelector(f"{root}/{prefix}", allow_not_found=True)
    )
    files_by_name = {
        file_info.base_name: file_info for file_info in file_infos if file_info.is_file
    }
    for name, file_info in files_by_name.items():
        if name.endswith(suffix):
            sidecar_name = name.removesuffix(suffix) + _SIDECAR_SUFFIX
            symbol = None
            if sidecar_name in files_by_name:
                with fs.open_input_file(
                    f"{root}/{prefix}{sidecar_name}"
                ) as sidecar_file:
                    symbol = sidecar_file.read().decode()
            yield _build_file_record(file_info, prefix, symbol)


def list_files(
    spark: SparkSession, root: str, prefixes: Sequence[str], suffix: str
) -> DataFrame:
    """List the files under ``prefixes`` of ``root`` as ``path, file_version, n_bytes``, plus ``symbol`` for fallback stems.

    Each prefix is either empty or a directory name with a trailing slash. Spark's built-in listing would go through a
    single process and skip empty files and names that start with an underscore.
    """
    uri = HadoopPath(spark, root).uri()

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prefix_index in (
            index for batch in batches for index in batch["id"].to_pylist()
        ):
            for records in batched(
                _iter_file_records(uri, prefixes[prefix_index], suffix),
                _FILES_PER_BATCH,
            ):
                yield pa.RecordBatch.from_pylist(list(records), _FILE_LIST_ARROW_SCHEMA)

    prefix_indices_df = spark.range(len(prefixes), numPartitions=len(prefixes))
    return materialize(
        prefix_indices_df.mapInArrow(list_directories, _FILE_LIST_SCHEMA), "files"
    )


def find_files(stems_df: DataFrame, root: str, prefix: str, suffix: str) -> DataFrame:
    """Look up existing files for ``symbol, stem`` rows without listing directories. The schema matches ``list_files``."""
    uri = HadoopPath(stems_df.sparkSession, root).uri()

    def lookup_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = open_file_system(uri)
        for batch in batches:
            records = []
            for symbol, default_stem in zip(
                batch["symbol"].to_pylist(), batch["stem"].to_pylist()
            ):
                for stem in filter(fits, (make_fallback_stem(symbol), default_stem)):
                    if (
                        file_info := fs.get_file_info(
                            f"{root_path}/{prefix}{stem}{suffix}"
                        )
                    ).is_file:
                        records.append(_build_file_record(file_info, prefix, symbol))
                        break
            yield pa.RecordBatch.from_pylist(records, _FILE_LIST_ARROW_SCHEMA)

    repartitioned_df = stems_df.select("symbol", "stem").repartition(
        stems_df.sparkSession.sparkContext.defaultParallelism
    )
    return materialize(
        repartitioned_df.mapInArrow(lookup_files, _FILE_LIST_SCHEMA), "files"
    )


def estimate_read_partitions(files_df: DataFrame) -> int:
    """Estimate the read partition count from file sizes, since the listing is tiny compared with the data it refers to."""
    total_cost_bytes = files_df.selectExpr(
        f"coalesce(sum(n_bytes + {_FILE_OPEN_COST_BYTES}), 0)"
    ).first()[0]
    return max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        total_cost_bytes // _BYTES_PER_TASK,
    )
