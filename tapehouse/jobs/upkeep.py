"""Importing, checking and compacting stored history. Each job writes new tables and changes no input."""

from pyspark.sql import DataFrame

from tapehouse.functions import clock, aliased_columns
from tapehouse.operators import candle_checks, ticks
from tapehouse.schemas import BAR_VALUE_COLUMNS
from tapehouse.sources import archives
from tapehouse.sources.archives import Archives
from tapehouse.sources.scratch import materialize, write_and_read


def import_archives(source: Archives, target: str, report: str) -> DataFrame:
    """Load all readable archives into one table, and list the others with their status in ``report``."""
    bars = source.bars().select(
        "folder",
        "symbol",
        "ts",
        *aliased_columns(trade_date=clock.trade_date("ts")),
        *BAR_VALUE_COLUMNS,
    )
    imported = write_and_read(bars, target, partition_by=["folder"])
    source.apart_from(imported).summaries().select("path", "status").write.parquet(
        report
    )
    return imported


def export_archives(
    candles: DataFrame, root: str, folder: str = archives.EQUITY
) -> DataFrame:
    """Write one archive per symbol, and return a manifest that is made by reading each file back."""
    files = Archives.of_symbols(archives.write(candles, root, folder), root, folder)
    figures = aliased_columns(
        n_lines="count(*)",
        first_time="min_by(ts, line_no)",
        last_time="max_by(ts, line_no)",
        total_volume="sum(volume)",
    )
    # An archive yields lines only from a member that is named after it.
    file_name = "substring_index(path, '/', -1)"
    member_name = f"concat(left({file_name}, length({file_name}) - {len(archives.SUFFIX)}), '.csv')"
    return (
        files.lines(times_as_text=True)
        .groupBy(
            "symbol", *aliased_columns(file_name=file_name, member_name=member_name)
        )
        .agg(*figures)
        .join(files.files.select("symbol", "n_bytes"), "symbol")
    )


def validate_candles(candles: DataFrame, target: str) -> DataFrame:
    """Sort every bar, in one pass, into ``verdict=clean`` or ``verdict=quarantine`` below ``target``.

    Returns the quarantine, with each bar's ``faults``.
    """
    verdict = "if(size(faults) = 0, 'clean', 'quarantine')"
    checked = candle_checks.with_faults(candles).select(
        "*", *aliased_columns(verdict=verdict)
    )
    return (
        write_and_read(checked, target, partition_by=["verdict"])
        .filter("verdict = 'quarantine'")
        .drop("verdict")
    )


def quarantine_ticks(captured: DataFrame, target: str) -> DataFrame:
    """Write the faulty ticks, with all their columns and their ``faults``, and return them."""
    # Once the faults are written their size is known, and a small table is joined without moving the ticks.
    faults = materialize(ticks.find_faults(captured), "faults")
    return write_and_read(captured.join(faults, "tick_id"), target)


def compact_ticks(captured: DataFrame, target: str) -> DataFrame:
    """Write the ticks without those that repeat their predecessor, in a folder per date, and return them."""
    return write_and_read(
        ticks.with_trade_date(ticks.drop_repeats(captured)),
        target,
        partition_by=["trade_date"],
    )
