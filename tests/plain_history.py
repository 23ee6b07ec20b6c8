"""Row-by-row reference parsers for symbol masters, history responses and archives, using the standard library."""

import csv
import gzip
import io
import json
import tarfile
import zlib
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq


def _try_parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def parse_master_keys(body):
    text = (body or "").strip().removesuffix(",")
    text = (
        ("" if text.startswith("{") else "{")
        + text
        + ("" if text.endswith("}") else "}")
    )
    return list(_try_parse_json(text) or _try_parse_json(text + "}") or [])


def is_ok(body):
    response = _try_parse_json(body)
    return isinstance(response, dict) and response.get("s") == "ok"


def parse_candle_entries(body):
    response = _try_parse_json(body)
    if is_ok(body) and isinstance(response.get("candles"), list):
        for entry in response["candles"]:
            if isinstance(entry, list) and len(entry) == 6 and type(entry[0]) is int:
                if all(value is None or type(value) in (int, float) for value in entry):
                    yield entry


def read_archive(path, content):
    """Return an archive's status and its CSV rows as ``(ts, values)`` tuples."""
    try:
        tar = tarfile.open(fileobj=io.BytesIO(gzip.decompress(content)), mode="r:")
        text = (
            tar.extractfile(path.split("/")[-1].replace(".tar.gz", ".csv"))
            .read()
            .decode()
        )
    except (OSError, EOFError, tarfile.TarError, zlib.error):
        return "bad_archive", []
    except KeyError:
        return "no_member", []
    header, *rows = csv.reader(io.StringIO(text))
    if header != ["timestamp", "open", "high", "low", "close", "volume"] or any(
        len(row) != 6 for row in rows
    ):
        return "bad_csv", []
    try:
        bars = [
            (
                datetime.fromisoformat(row[0]),
                tuple(float(cell) if cell else None for cell in row[1:]),
            )
            for row in rows
        ]
    except ValueError:
        return "bad_csv", []
    return ("ok" if bars else "empty"), bars


def chunks(start, now, days):
    while start < now:
        end = min(start + timedelta(days=days), now)
        yield int(start.timestamp()), int(end.timestamp()) - 60
        start = end


class ReferenceHistory:
    """In-memory reference model of the history data, with bars stored as ``{symbol: {ts: values}}``."""

    def __init__(self, data_dir):
        def read_rows(table):
            return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()

        keys = {
            (row["segment"], key)
            for row in read_rows("symbol_masters")
            for key in parse_master_keys(row["body"])
        }
        self.listed = {
            "equity": {
                key for segment, key in keys if segment == "CM" and key.endswith("-EQ")
            },
            "index": {
                key
                for segment, key in keys
                if segment == "CM" and key.endswith("-INDEX")
            },
            "future": {
                key for segment, key in keys if segment == "FO" and key.endswith("FUT")
            },
            "option": {
                key
                for segment, key in keys
                if segment == "FO" and key[:4] == "NSE:" and key[-2:] in ("CE", "PE")
            },
        }

        self.ticked = {
            row["symbol"]
            for table in ("captured_ticks", "index_ticks")
            for row in read_rows(table)
        }

        self.stored = defaultdict(dict)
        for row in read_rows("stored_candles"):
            symbol, ts, *values = row.values()
            self.stored[symbol][ts] = tuple(values)

        self.fetched = defaultdict(dict)
        self.replies = sorted(
            read_rows("history_responses"), key=lambda row: row["response_id"]
        )
        for row in self.replies:
            for ts, *values in (
                parse_candle_entries(row["body"]) if row["resolution"] == "1" else []
            ):
                self.fetched[row["symbol"]][datetime.fromtimestamp(ts, UTC)] = tuple(
                    values
                )

        self.files = {
            row["path"]: read_archive(row["path"], row["content"])
            for row in read_rows("candle_archives")
        }
        self.lines = {"equity": defaultdict(list), "options": defaultdict(list)}
        for path, (_, bars) in self.files.items():
            folder, file_name = path.split("/")
            self.lines[folder][
                file_name.removesuffix(".tar.gz").replace("_", ":", 1)
            ] = bars

    def archived(self, folder):
        return defaultdict(
            dict, {symbol: dict(bars) for symbol, bars in self.lines[folder].items()}
        )

    def download(self, symbol, start, now, days=100):
        bounds = list(chunks(start, now, days))
        bars = self.fetched[symbol].items()
        return {
            ts: values
            for ts, values in bars
            if any(low <= ts.timestamp() <= high for low, high in bounds)
        }
