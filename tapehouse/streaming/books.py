"""Current orders, trades and positions per account, stored in and read from Spark's streaming state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapehouse.operators import accounts
from tapehouse.session import configured
from tapehouse.sources.folders import HadoopPath
from tapehouse.streaming.batches import ROCKSDB_STATE_CONF, StreamConfig

_ENTRY_SCHEMA = "account_id BIGINT, channel STRING, id STRING, seq BIGINT, recv_ts TIMESTAMP, payload STRING"
_STREAM_CONF = {
    **ROCKSDB_STATE_CONF,
    # Reading a single state partition requires a snapshot, so every micro-batch must write one.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}


def keep_books(events: DataFrame, run: StreamConfig) -> StreamingQuery:
    """Maintain account books from an event stream. The books are the aggregation state, so no other output is written.

    The state is keyed by entry, which spreads a high-volume account across all tasks.
    """
    with configured(events.sparkSession, _STREAM_CONF):
        return (
            run.writer(accounts.get_latest_entries(events), "update")
            .format("noop")
            .start()
        )


class AccountBooks:
    """Reads account books from the ``checkpoint`` of ``keep_books``, from any session and even while the stream runs."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._spark = spark
        self._progress = StreamConfig(checkpoint).progress

    def last_batch(self) -> int | None:
        """Return the ID of the last committed micro-batch, or None if there is none."""
        commit_files = HadoopPath(self._spark, f"{self._progress}/commits").names()
        return max((int(name) for name in commit_files if name.isdigit()), default=None)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return the latest event per entry as of ``batch_id`` (default: the last). Spark retains only recent batches."""
        batch_id = self.last_batch() if batch_id is None else batch_id
        return self._nothing() if batch_id is None else self._state(batchId=batch_id)

    def find(
        self, account_id: int, channel: str, entry_id: str | int | None = None
    ) -> DataFrame:
        """Return an account's entries for a channel. With ``entry_id``, look up that entry in a single state partition."""
        if entry_id is None:
            entries_df = self.read()
        else:
            entries_df = self._partition_of(account_id, channel, str(entry_id)).filter(
                F.col("id") == str(entry_id)
            )
        return entries_df.filter(
            (F.col("account_id") == account_id) & (F.col("channel") == channel)
        )

    def _partition_of(self, account_id: int, channel: str, entry_id: str) -> DataFrame:
        if (batch_id := self.last_batch()) is None:
            return self._nothing()
        key_hash = F.hash(
            F.lit(account_id).cast("bigint"), F.lit(channel), F.lit(entry_id)
        )
        metadata_df = self._spark.read.format("state-metadata").load(self._progress)
        partition_id = metadata_df.select(F.pmod(key_hash, "numPartitions")).first()[0]
        return self._state(
            batchId=batch_id,
            snapshotStartBatchId=batch_id,
            snapshotPartitionId=partition_id,
        )

    def _state(self, **options: int) -> DataFrame:
        state_df = (
            self._spark.read.format("statestore")
            .options(**options)
            .load(self._progress)
        )
        # The ``max_by`` aggregation buffer holds the selected value, followed by its ordering value.
        value_field = state_df.schema["value"].dataType.names[0]
        return state_df.select("key.*", f"value.{value_field}.*")

    def _nothing(self) -> DataFrame:
        return self._spark.createDataFrame([], _ENTRY_SCHEMA)
