"""Stage a symbol's bars until every chunk in its plan has been fetched.

The bars of each wave (batch of requests) are staged alongside the journal, whose entries record the wave that
fulfilled them. Published plans are recorded so that each is published only once.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tapehouse.functions import aliased_columns
from tapehouse.jobs.journal import Journal
from tapehouse.operators.joins import lookup_join, get_latest_records_by_window
from tapehouse.schemas import BAR_VALUE_COLUMNS, CANDLE_SCHEMA
from tapehouse.sources.scratch import materialize
from tapehouse.sources.tables import append_without_duplicates, read_table_or_empty

_PLAN_KEY_COLUMNS = ["symbol", "planned_in"]


@dataclass(frozen=True)
class Barrier:
    """Tracks the staged bars and published plans of a ``journal``."""

    journal: Journal

    def keep(self, bars: DataFrame) -> str:
        """Stage a wave's bars and return the wave ID to record in the journal."""
        wave_id = uuid.uuid4().hex
        bars.select("symbol", "ts", *BAR_VALUE_COLUMNS, "response_id").write.parquet(
            f"{self._bars_path}/wave={wave_id}"
        )
        return wave_id

    def chunks(self, symbols: DataFrame | None = None) -> DataFrame:
        """Return the requests of the current plans, optionally filtered to ``symbols``."""
        return self.journal.read(symbols).filter("NOT superseded")

    def progress(self, symbols: DataFrame | None = None) -> DataFrame:
        """Return ``n_chunks``, ``n_open``, ``calls``, ``waves`` and ``written`` for each current plan.

        ``written`` is null until the plan is published.
        """
        aggregations = aliased_columns(
            n_chunks="int(count(*))",
            n_open="int(count_if(is_open))",
            calls="sum(calls)",
            waves="collect_set(stored_in)",
        )
        published = read_table_or_empty(
            self.journal.spark,
            self._passed_path,
            "symbol STRING, planned_in INT, written BOOLEAN",
        )
        return (
            self.chunks(symbols)
            .groupBy(*_PLAN_KEY_COLUMNS)
            .agg(*aggregations)
            .join(published, _PLAN_KEY_COLUMNS, "left")
        )

    def complete(self, symbols: DataFrame | None = None) -> DataFrame:
        """Materialize and return the unpublished plans that have no open requests."""
        return materialize(
            self.progress(symbols).filter("n_open = 0 AND written IS NULL"), "complete"
        )

    def bars_of(self, plans: DataFrame) -> DataFrame:
        """Return the latest version of each staged bar for the given plans."""
        return get_latest_records_by_window(
            self._kept(plans), ["symbol", "ts"], by=["response_id"]
        )

    def let_pass(self, plans: DataFrame, written_symbols: DataFrame) -> None:
        """Mark ``plans`` as published. Plans whose ``symbol`` is not in ``written_symbols`` had no bars."""
        outcomes = plans.select(_PLAN_KEY_COLUMNS).join(
            written_symbols.select("symbol", *aliased_columns(found="true")),
            "symbol",
            "left",
        )
        append_without_duplicates(
            outcomes.select(
                *_PLAN_KEY_COLUMNS, *aliased_columns(written="found IS NOT NULL")
            ),
            self._passed_path,
        )

    def carry_over(self, target: "Barrier") -> None:
        """Copy the outcomes of the current plans, and the staged bars of the unpublished ones, to ``target``."""
        plans = materialize(self.progress(), "plans")
        pending_bars = self._kept(plans.filter("written IS NULL"))
        pending_bars.write.partitionBy("wave").parquet(target._bars_path)
        plans.filter("written IS NOT NULL").select(
            *_PLAN_KEY_COLUMNS, "written"
        ).write.parquet(target._passed_path)

    @property
    def _bars_path(self) -> str:
        return f"{self.journal.path}/bars"

    @property
    def _passed_path(self) -> str:
        return f"{self.journal.path}/published"

    def _kept(self, plans: DataFrame) -> DataFrame:
        """Read the staged bars for the given plans, scanning only the wave partitions they reference."""
        symbol_waves = plans.selectExpr("symbol", "explode(waves) AS wave")
        partition_dirs = [
            f"wave={row.wave}"
            for row in symbol_waves.select("wave").distinct().collect()
        ]
        staged_bars = read_table_or_empty(
            self.journal.spark,
            self._bars_path,
            f"{CANDLE_SCHEMA}, response_id BIGINT, wave STRING",
            partition_dirs,
        )
        return lookup_join(staged_bars, symbol_waves, ["symbol", "wave"], "left_semi")
