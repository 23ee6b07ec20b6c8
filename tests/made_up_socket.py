"""Fake socket client for streaming tests."""

from pathlib import Path

from tapehouse.schemas import TABLE_SCHEMAS
from tapehouse.streaming import landing
from tapehouse.streaming.batches import StreamConfig
from tests.support import frame


def delete_last_commit(config: StreamConfig) -> None:
    """Delete the latest checkpoint commit to simulate a crash, so the last micro-batch is replayed on restart."""
    commits_dir = Path(config.progress, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


class FakeSocket:
    """Writes rows to a landing directory and restarts the job from its checkpoint after each delivery."""

    def __init__(
        self, spark, folder, job, table="feed_messages", order=lambda messages: messages
    ):
        self.spark = spark
        self.job = job
        self.schema = TABLE_SCHEMAS.get(table, table)
        self.order = order
        self.inbox = str(folder / "inbox")
        self.run = StreamConfig(str(folder / "checkpoint"))

    def land(self, rows):
        frame(self.spark, self.schema, rows).coalesce(2).write.mode("append").parquet(
            self.inbox
        )

    def start(self):
        return self.job(
            self.order(
                landing.read_landing_stream(self.spark, self.inbox, self.schema)
            ),
            self.run,
        )

    def deliver(self, *batches):
        for rows in batches:
            self.land(rows)
            self.start().awaitTermination()

    def repeat_last_batch(self):
        delete_last_commit(self.run)
        self.start().awaitTermination()
