"""Exchange time.

The exchange keeps India Standard Time, a fixed offset without daylight saving. Everything here is
arithmetic on epoch seconds, so no result depends on the zone of the session or the machine.
"""

from datetime import UTC, datetime, timedelta, timezone

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

IST_OFFSET = 5 * HOUR + 30 * MINUTE
IST = timezone(timedelta(seconds=IST_OFFSET), "IST")

SESSION_OPEN = 9 * HOUR + 15 * MINUTE
SESSION_CLOSE = 15 * HOUR + 30 * MINUTE
SESSION_MINUTES = (SESSION_CLOSE - SESSION_OPEN) // MINUTE
SESSION_QUARTER_HOURS = (SESSION_CLOSE - SESSION_OPEN) // QUARTER_HOUR

# The years 1 to 9999, which is what a timestamp column can hold.
MIN_EPOCH_SECOND = -62_135_596_800
MAX_EPOCH_SECOND = 253_402_300_799


def timestamp_literal(moment: datetime) -> str:
    """A timestamp literal. A moment without a zone is taken as exchange time."""
    zoned = moment if moment.tzinfo else moment.replace(tzinfo=IST)
    micros = (zoned - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)
    return f"timestamp_micros({micros})"


def add_seconds(ts: str, seconds: int | str) -> str:
    """``ts`` moved by a whole number of elapsed seconds."""
    return f"timestamp_micros(unix_micros({ts}) + ({seconds}) * 1000000L)"


def seconds_between(earlier: str, later: str) -> str:
    """Elapsed seconds, with fractions."""
    return f"((unix_micros({later}) - unix_micros({earlier})) / 1e6)"


def seconds_since_epoch_time(epoch_seconds: str, ts: str) -> str:
    """How far ``ts`` lies after a time given in epoch seconds, however wild that number is."""
    return f"((unix_micros({ts}) - {epoch_seconds} * 1e6) / 1e6)"


def period_start(ts: str, seconds: int, anchor: int = 0) -> str:
    """The start of the period holding ``ts``; one period starts ``anchor`` seconds after midnight."""
    return f"timestamp_seconds(unix_seconds({ts}) - pmod(unix_seconds({ts}) + {IST_OFFSET - anchor}, {seconds}))"


def trade_date(ts: str) -> str:
    """The exchange's date at ``ts``."""
    return (
        f"date_from_unix_date(int(floor((unix_seconds({ts}) + {IST_OFFSET}) / {DAY})))"
    )


def second_of_day(ts: str) -> str:
    """Whole seconds since the exchange's last midnight."""
    return f"pmod(unix_seconds({ts}) + {IST_OFFSET}, {DAY})"


def timestamp_on_date(date: str, second: int | str = 0) -> str:
    """The instant that is ``second`` seconds into an exchange date."""
    return f"timestamp_seconds(unix_date({date}) * {DAY}L - {IST_OFFSET} + ({second}))"


def in_session(ts: str) -> str:
    """True from the open up to, not including, the close."""
    return f"{second_of_day(ts)} BETWEEN {SESSION_OPEN} AND {SESSION_CLOSE - 1}"


def session_slot(ts: str, seconds: int) -> str:
    """The number of whole periods between the open and ``ts``; negative before the open."""
    return f"int(floor(({second_of_day(ts)} - {SESSION_OPEN}) / {seconds}))"


def format_exchange_time(ts: str) -> str:
    """Exchange time to the second, like ``2021-05-27 12:11:25``."""
    return f"string(TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 SECOND * (unix_seconds({ts}) + {IST_OFFSET}))"


def format_archive_time(ts: str) -> str:
    """The time format of the candle files, like ``2021-05-27T12:11:25.000000+0530``."""
    return f"concat(replace({format_exchange_time(ts)}, ' ', 'T'), '.000000+0530')"
