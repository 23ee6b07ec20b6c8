"""``foreachBatch`` helpers for streams of messages numbered by ``seq``."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapehouse.functions import clock, aliased_columns
from tapehouse.sources import scratch

# Use RocksDB for streams with unbounded state, to keep that state off the executor heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as ``"30 seconds"``, the query processes all available input and then stops.
    Restarting with the same ``checkpoint`` resumes where it stopped.
    """

    checkpoint: str
    interval: str | None = None

    @property
    def progress(self) -> str:
        """The directory used as Spark's ``checkpointLocation``."""
        return self.path("progress")

    def writer(self, stream_df: DataFrame, mode: str) -> DataStreamWriter:
        """Return a stream writer configured with this checkpoint and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", self.progress)
            .trigger(**trigger)
        )

    def start(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its ID. After a failure, the same batch and ID are replayed."""

        def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch.temporary_copies():
                handler(batch_df, batch_id)

        return self.writer(stream_df, mode).foreachBatch(handle_with_cleanup).start()

    def path(self, name: str) -> str:
        """Return a path under the checkpoint directory for a table that the stream needs in order to resume."""
        return f"{self.checkpoint}/{name}"


class MicroBatch:
    """The rows (``seq, recv_ts, ...``) of the micro-batch with ID ``number``, with lazily computed statistics."""

    def __init__(self, rows: DataFrame, number: int):
        self.rows, self.number = rows, number

    @cached_property
    def _extent(self) -> Row:
        dates_expr = f"collect_set({clock.trade_date('recv_ts')})"
        aggregates = aliased_columns(
            n_rows="count(*)",
            first_seq="min(seq)",
            last_seq="max(seq)",
            dates=dates_expr,
        )
        return self.rows.agg(*aggregates).first()

    @property
    def n_rows(self) -> int:
        """The number of messages."""
        return self._extent.n_rows

    @property
    def seq_range(self) -> tuple[int, int]:
        """The minimum and maximum ``seq``."""
        return self._extent.first_seq, self._extent.last_seq

    @property
    def dates(self) -> list[date]:
        """The exchange dates on which the messages were received."""
        return self._extent.dates


def for_each_batch(
    stream_df: DataFrame, config: StreamConfig, handler: Callable[[MicroBatch], None]
) -> StreamingQuery:
    """Call ``handler``, which must be idempotent, on each micro-batch."""
    return config.start(
        stream_df, lambda batch_df, batch_id: handler(MicroBatch(batch_df, batch_id))
    )
