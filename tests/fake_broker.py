"""A fake broker for tests. It runs in separate worker processes, so it logs its calls to files."""

import json
import time
import uuid
from pathlib import Path

SECONDS_PER_DAY = 86400
BAR_OFFSETS_SECONDS = (4 * 3600, 9 * 3600)


def bar_times(low: int, high: int) -> list[int]:
    """Return the bar timestamps from ``low`` to ``high`` inclusive. Every symbol has two bars per day."""
    return [
        ts
        for day in range(low // SECONDS_PER_DAY, high // SECONDS_PER_DAY + 1)
        for offset in BAR_OFFSETS_SECONDS
        if low <= (ts := day * SECONDS_PER_DAY + offset) <= high
    ]


class FakeConnection:
    """Starts with an expired token. ``DOWN`` symbols raise an error, and ``DENIED`` ones always fail authentication."""

    def __init__(self, journal: str | None = None):
        self._journal = journal
        self._name = uuid.uuid4().hex
        self._logged_in = False

    def history(self, request):
        self._note(request["symbol"])
        if "DOWN" in request["symbol"]:
            raise ConnectionError("no route")
        if "DENIED" in request["symbol"] or not self._logged_in:
            return json.dumps({"s": "error", "code": -16})
        timestamps = bar_times(int(request["range_from"]), int(request["range_to"]))
        return json.dumps(
            {"s": "ok", "candles": [[ts, 2, 2, 2, 2, 1] for ts in timestamps]}
        )

    def renew_token(self):
        self._note("renew")
        self._logged_in = True
        return True

    def _note(self, event):
        if self._journal:
            with Path(self._journal, self._name).open("a") as journal:
                print(time.time(), event, file=journal)


class PartialHistoryConnection(FakeConnection):
    """Times out on requests whose range starts before ``earliest_ts``, in epoch seconds."""

    def __init__(self, earliest_ts: int, journal: str | None = None):
        super().__init__(journal)
        self._first_second = earliest_ts

    def history(self, request):
        if int(request["range_from"]) < self._first_second:
            raise TimeoutError("no answer")
        return super().history(request)


class RateLimitedConnection(FakeConnection):
    """Starts authenticated, but returns a rate limit error for the first ``n_throttled_calls`` calls."""

    def __init__(self, n_throttled_calls: int, journal: str):
        super().__init__(journal)
        self._n_refusals = n_throttled_calls
        self._logged_in = True

    def history(self, request):
        body, self._n_refusals = super().history(request), self._n_refusals - 1
        return (
            body if self._n_refusals < 0 else json.dumps({"s": "error", "code": -353})
        )


def read_connection_logs(folder: Path) -> list[list[tuple[float, str]]]:
    """Return the logged ``(timestamp, event)`` pairs of each connection."""
    return [
        [
            (float(ts), event)
            for ts, event in map(str.split, path.read_text().splitlines())
        ]
        for path in folder.iterdir()
    ]
