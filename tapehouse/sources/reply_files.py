"""Store raw broker responses as one JSON file each: ``resolution=R/range=FROM_TO/symbol-NAME.json``.

Saving a response again overwrites its file. Spark's JSON reader can load the directory as a partitioned table.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tapehouse.functions import aliased_columns
from tapehouse.schemas import REQUEST_SCHEMA, REQUEST_COLUMNS
from tapehouse.sources.folders import HadoopPath, open_file_system, replacing
from tapehouse.sources.symbol_files import MAX_STEM_BYTES

_FILE_STEM_EXPR = f"if(length(url_encode(symbol)) <= {MAX_STEM_BYTES}, url_encode(symbol), sha2(symbol, 256))"
_PATH_EXPR = (
    "concat('resolution=', url_encode(resolution), '/range=', url_encode(range_from), '_', url_encode(range_to), "
    f"'/symbol-', {_FILE_STEM_EXPR}, '.json')"
)
_CONTENT_COLUMNS_SQL = ", ".join(
    name for name in (*REQUEST_COLUMNS, "response_id", "body") if name != "resolution"
)


def save(replies_df: DataFrame, base_dir: str) -> None:
    """Write each row (request columns, ``response_id`` and ``body``) to its own JSON file."""
    uri = HadoopPath(replies_df.sparkSession, base_dir).uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_file_system(uri)
        for batch in batches:
            for path, line in zip(batch["path"].to_pylist(), batch["line"]):
                fs.create_dir(f"{root}/{path.rpartition('/')[0]}")
                with replacing(fs, f"{root}/{path}") as output_file:
                    output_file.write(line.as_buffer())
            yield batch.select(["path"])

    files_df = replies_df.select(
        *aliased_columns(
            path=_PATH_EXPR, line=rf"to_json(struct({_CONTENT_COLUMNS_SQL})) || '\n'"
        )
    )
    files_df.mapInArrow(write_files, "path STRING").write.format("noop").mode(
        "append"
    ).save()


def load(requests_df: DataFrame, base_dir: str) -> DataFrame:
    """Return each request with the ``response_id`` and ``body`` from its file, which must already exist."""
    uri = HadoopPath(requests_df.sparkSession, base_dir).uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_file_system(uri)
        for batch in batches:
            for row_index, path in enumerate(batch["path"].to_pylist()):
                with fs.open_input_file(f"{root}/{path}") as input_file:
                    yield batch.slice(row_index, 1).append_column(
                        "line", pa.array([input_file.read().decode()])
                    )

    paths_df = requests_df.select(*REQUEST_COLUMNS, *aliased_columns(path=_PATH_EXPR))
    lines_df = paths_df.mapInArrow(
        read_files, f"{REQUEST_SCHEMA}, path STRING, line STRING"
    )
    return lines_df.selectExpr(
        *REQUEST_COLUMNS,
        "inline(array(from_json(line, 'response_id BIGINT, body STRING')))",
    )
