"""Reload option archives using a persistent journal, overwriting each once all of its chunks are fetched.

Archives are overwritten rather than merged, so writing one from a subset of its chunks would lose data. Each wave's
bars are therefore staged alongside the journal, and a symbol is published only when it has no open requests. An
interrupted run or a failed chunk leaves the existing archive in place, and a later run fetches only what is missing.
"""

from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame

from tapehouse.functions import clock, aliased_columns
from tapehouse.jobs.barrier import Barrier
from tapehouse.jobs.journal import BackOff, Journal
from tapehouse.jobs.loading import Loader
from tapehouse.operators.joins import lookup_join
from tapehouse.schemas import BAR_VALUE_COLUMNS, REQUEST_COLUMNS
from tapehouse.sources import archives
from tapehouse.sources.broker import BarSource
from tapehouse.sources.scratch import materialize, temporary_copies


@dataclass(frozen=True)
class OptionReload:
    """Reloads the option archives under ``root``. The ``journal`` must be dedicated to this directory."""

    broker: BarSource
    journal: Journal
    root: str
    error_log: str
    back_off: BackOff | None = None

    def plan(self, requests: DataFrame) -> None:
        """Register each symbol's one-minute ``requests`` as its full history, superseding any earlier run's plan.

        Skips symbols that have no new requests, and those this run already planned before being interrupted.
        """
        current_chunks = self._barrier.chunks()
        changed_symbols = requests.join(
            current_chunks, list(REQUEST_COLUMNS), "left_anti"
        ).select("symbol")
        symbols_to_plan = changed_symbols.subtract(
            current_chunks.filter(f"planned_in = {self.journal.current_run()}").select(
                "symbol"
            )
        )
        self.journal.plan(
            *(
                lookup_join(df, symbols_to_plan, ["symbol"], "left_semi")
                for df in (requests, current_chunks)
            )
        )

    def fetch(self, max_waves: int | None = None) -> list[DataFrame]:
        """Run the requests that are due, publish completed archives after each wave, and return each wave's bars."""
        self._publish()
        wave_bars = []
        for wave in islice(self._loader().waves(), max_waves):
            wave_bars.append(wave.bars)
            self._publish(wave.calls)
        return wave_bars

    def run(self, requests: DataFrame | None = None) -> list[DataFrame]:
        """Start or resume a run: fetch the outstanding chunks of earlier plans, then plan and fetch ``requests``."""
        wave_bars = [] if self.journal.is_empty() else self.fetch()
        if requests is not None:
            self.plan(requests)
            wave_bars += self.fetch()
        self._loader().end_run()
        return wave_bars

    def status(self) -> DataFrame:
        """Return ``n_chunks``, ``n_open``, ``calls`` and ``status`` for each symbol.

        The status is ``incomplete``, ``reloaded`` or ``no_data``.
        """
        status_expr = "CASE WHEN written IS NULL THEN 'incomplete' WHEN written THEN 'reloaded' ELSE 'no_data' END"
        return self._barrier.progress().select(
            "symbol",
            "n_chunks",
            "n_open",
            "calls",
            *aliased_columns(status=status_expr),
        )

    @property
    def _barrier(self) -> Barrier:
        return Barrier(self.journal)

    def _loader(self) -> Loader:
        return Loader(
            self.broker, self.journal, self._barrier.keep, self.error_log, self.back_off
        )

    def _publish(self, calls: DataFrame | None = None) -> None:
        """Write the archives of completed plans, then mark them published, so an interruption only repeats a write.

        If a wave's ``calls`` are given, only their symbols are checked.
        """
        with temporary_copies():
            symbols = (
                None
                if calls is None
                else materialize(calls.select("symbol").distinct(), "called")
            )
            completed_plans = self._barrier.complete(symbols)
            if completed_plans.isEmpty():
                return
            minute_ts = aliased_columns(ts=clock.period_start("ts", clock.MINUTE))
            bars = self._barrier.bars_of(completed_plans).select(
                "symbol", *minute_ts, *BAR_VALUE_COLUMNS
            )
            self._barrier.let_pass(
                completed_plans, archives.write(bars, self.root, archives.OPTIONS)
            )
