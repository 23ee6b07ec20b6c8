"""Per-minute streaming valuation of every account, from order socket events and ticks.

Both streams are converted to ``valuation`` entries and logged by mark time. Each micro-batch revalues an account from
the earliest affected mark: a new or corrected trade affects only its own account, while a tick or a change in the set
of marks affects all accounts. Revaluation starts from an *opening snapshot*, the aggregate of all entries before a
given hour, and reads the log only from that hour on. The cost of a batch therefore depends on how late its messages
are, not on how long the stream has been running.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapehouse.functions import clock, aliased_columns
from tapehouse.operators import valuation
from tapehouse.session import configured
from tapehouse.sources.folders import HadoopPath
from tapehouse.sources.scratch import materialize
from tapehouse.streaming.batches import ROCKSDB_STATE_CONF, StreamConfig
from tapehouse.streaming.boards import create_date_partitioned_table
from tapehouse.streaming.hourly_log import HourlyLog, format_hour_partition

_VALUATION_SCHEMA = "account_id BIGINT, ts TIMESTAMP, n_positions INT, exposure DOUBLE, pnl DOUBLE, peak DOUBLE"
_KEY_COLUMNS = ["account_id", "ts"]


def _get_mark_times(entries: DataFrame) -> set[int]:
    """Return the distinct mark times in epoch seconds. The calendar bounds their number, so collecting them is safe."""
    return {
        epoch_seconds
        for (epoch_seconds,) in entries.selectExpr("unix_seconds(mark)")
        .distinct()
        .collect()
    }


class _OpeningSnapshots:
    """Opening snapshots written by batches before ``batch_id``, each stored in a ``HOUR/BATCH`` directory."""

    def __init__(self, spark: SparkSession, path: str, batch_id: int):
        self._spark = spark
        self._path = path
        self._batch_id = batch_id
        self.hours = sorted(HadoopPath(spark, path).names())

    def latest(self, hour: str) -> tuple[str, DataFrame | None]:
        """Return the hour and entries of the latest snapshot at or before ``hour``, or ``("", None)`` if none exists."""
        for snapshot_hour in (h for h in reversed(self.hours) if h <= hour):
            batch_ids = map(
                int, HadoopPath(self._spark, f"{self._path}/{snapshot_hour}").names()
            )
            if earlier_ids := [
                writer_id for writer_id in batch_ids if writer_id < self._batch_id
            ]:
                entries = self._spark.read.parquet(
                    f"{self._path}/{snapshot_hour}/{max(earlier_ids)}"
                )
                return snapshot_hour, entries.dropDuplicates(["account_id", "symbol"])
        return "", None

    def write(self, hour: str, entries: DataFrame) -> None:
        """Aggregate the entries before ``hour`` and write them as that hour's snapshot."""
        snapshot = valuation.compute_opening_balances(
            entries.filter(f"{format_hour_partition('mark')} < '{hour}'")
        )
        snapshot.write.mode("append").parquet(f"{self._path}/{hour}/{self._batch_id}")


class LivePnl:
    """Maintains exposure, cumulative PnL and drawdown per account and minute in a table at ``target``.

    The result does not depend on how the two streams are batched, interleaved, replayed or restarted.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._spark = spark
        self._table = create_date_partitioned_table(
            spark, target, _VALUATION_SCHEMA, _KEY_COLUMNS
        )

    def start(
        self, events: DataFrame, ticks: DataFrame, config: StreamConfig
    ) -> StreamingQuery:
        """Start the query over account events and ticks. The state store holds each trade's current version."""
        reports = valuation.trade_reports(events).unionByName(
            valuation.tick_reports(ticks)
        )
        with configured(self._spark, ROCKSDB_STATE_CONF):
            return config.start(
                reports,
                lambda batch_df, batch_id: self._update(batch_df, batch_id, config),
                mode="update",
            )

    def read(self) -> DataFrame:
        """Return the current valuations, rounded to hide floating-point differences caused by summation order."""
        amounts = aliased_columns(
            exposure="round(exposure, 4)",
            pnl="round(pnl, 4)",
            drawdown="round(peak - pnl, 4)",
        )
        return (
            self._table.read()
            .filter("pnl IS NOT NULL")
            .select(*_KEY_COLUMNS, "n_positions", *amounts)
        )

    def _update(self, batch_df: DataFrame, batch_id: int, config: StreamConfig) -> None:
        # Adaptive query execution is disabled in a stateful stream's session, so continue in the caller's session.
        files = materialize(
            valuation.get_latest_reports(batch_df), "reports"
        ).inputFiles()
        reports = self._spark.read.schema(batch_df.schema).parquet(*files)
        first_tick_expr = "unix_seconds(min(mark) FILTER (WHERE account_id IS NULL))"
        lower_bounds = reports.selectExpr(
            format_hour_partition("min(mark)"),
            "unix_seconds(min(mark))",
            first_tick_expr,
        )
        first_hour, first_mark, first_tick = lower_bounds.first()
        if first_mark is None:
            return

        log = HourlyLog(self._spark, config.path("log"), batch_df.schema, "mark")
        log.add(reports, batch_id)
        snapshots = _OpeningSnapshots(self._spark, config.path("openings"), batch_id)
        base_hour, snapshot = snapshots.latest(first_hour)
        hours = [hour for hour in log.hours() if hour >= base_hour]

        def read_entries_as_of(max_batch_id: int) -> DataFrame:
            log_entries = valuation.entries(
                log.read(hours).filter(f"batch_id <= {max_batch_id}").drop("batch_id")
            )
            return (
                log_entries if snapshot is None else log_entries.unionByName(snapshot)
            )

        entries = materialize(read_entries_as_of(batch_id), "entries")
        marks = _get_mark_times(entries)
        global_change_marks = (
            marks ^ _get_mark_times(read_entries_as_of(batch_id - 1))
        ) | ({first_tick} - {None})
        global_start_expr = (
            f"timestamp_seconds({min(global_change_marks, default='NULL')})"
        )
        affected = reports.select("account_id", "mark").union(
            entries.selectExpr("account_id", global_start_expr)
        )
        start_times = materialize(
            affected.dropna()
            .groupBy("account_id")
            .agg(*aliased_columns(since="min(mark)")),
            "starts",
        )
        self._revalue(
            entries,
            start_times,
            max((mark for mark in marks if mark < first_mark), default=first_mark),
        )

        for hour in sorted(
            {*(hour for hour in snapshots.hours if hour > base_hour), hours[-1]}
            - {base_hour}
        ):
            snapshots.write(hour, entries)

    def _revalue(
        self, entries: DataFrame, start_times: DataFrame, last_unchanged_mark: int
    ) -> None:
        """Upsert each account's valuations from its ``since`` time on. Rows with no replacement get a null tombstone."""
        lower_bound = f"timestamp_seconds({last_unchanged_mark})"
        existing = self._table.read(
            f"day >= string({clock.trade_date(lower_bound)}) AND ts >= {lower_bound}"
        )
        existing = existing.filter("pnl IS NOT NULL").join(start_times, "account_id")
        peaks = (
            existing.filter("ts < since")
            .groupBy("account_id")
            .agg(*aliased_columns(peak="max(peak)"))
        )
        revalued = valuation.value_accounts(
            entries, start_times.join(peaks, "account_id", "left")
        )
        self._table.upsert(
            revalued.join(
                existing.filter("ts >= since").select(_KEY_COLUMNS),
                _KEY_COLUMNS,
                "full",
            )
        )
