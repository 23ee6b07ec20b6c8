"""SQL expression builders for parsing ticker symbols and deriving file and table names from them."""

from tapehouse.functions import quoted

MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
# Single-character month codes used by weekly expiries, January to December.
MONTH_CODES = "123456789OND"

_MONTHLY_EXPIRY_PATTERN = rf"[23]\d(?:{'|'.join(MONTH_NAMES)})"
_WEEKLY_EXPIRY_PATTERN = rf"[23]\d[{MONTH_CODES}][0-3]\d"
# An underlying may end in digits, which makes parsing ambiguous; the lazy match picks the shortest underlying.
_OPTION_PATTERN = quoted(
    rf"(?s)\ANSE:(.+?)({_MONTHLY_EXPIRY_PATTERN}|{_WEEKLY_EXPIRY_PATTERN})([1-9]\d*(?:\.\d+)?)(?:CE|PE)\z"
)
_FUTURE_PATTERN = quoted(rf"(?s)\ANSE:(.+)({_MONTHLY_EXPIRY_PATTERN})FUT\z")

MAX_TABLE_NAME_LENGTH = 63


def instrument_kind(segment: str, symbol: str) -> str:
    """Classify a symbol master key as ``equity``, ``index``, ``future`` or ``option``, or null if none applies."""
    return f"""CASE
        WHEN {segment} = 'CM' AND endswith({symbol}, '-EQ') THEN 'equity'
        WHEN {segment} = 'CM' AND endswith({symbol}, '-INDEX') THEN 'index'
        WHEN {segment} = 'FO' AND endswith({symbol}, 'FUT') THEN 'future'
        WHEN {segment} = 'FO' AND startswith({symbol}, 'NSE:') AND right({symbol}, 2) IN ('CE', 'PE') THEN 'option'
    END"""


def _extract_group(symbol: str, pattern: str, group_index: int) -> str:
    return f"nullif(regexp_extract({symbol}, {pattern}, {group_index}), '')"


def is_option(symbol: str) -> str:
    """Return a predicate that is true if the symbol parses as an option."""
    return f"{symbol} RLIKE {_OPTION_PATTERN}"


def is_future(symbol: str) -> str:
    """Return a predicate that is true if the symbol parses as a monthly future."""
    return f"(endswith({symbol}, 'FUT') AND {symbol} RLIKE {_FUTURE_PATTERN})"


def parse_option_symbol(symbol: str) -> dict[str, str]:
    """Extract ``underlying``, ``expiry_code``, ``strike`` and ``side``. The first three are null if parsing fails."""
    return {
        "underlying": _extract_group(symbol, _OPTION_PATTERN, 1),
        "expiry_code": _extract_group(symbol, _OPTION_PATTERN, 2),
        "strike": f"double({_extract_group(symbol, _OPTION_PATTERN, 3)})",
        "side": f"right({symbol}, 2)",
    }


def parse_future_symbol(symbol: str) -> dict[str, str]:
    """Extract ``underlying`` and ``expiry_code``. Both are null if the symbol is not a future."""
    return {
        "underlying": _extract_group(symbol, _FUTURE_PATTERN, 1),
        "expiry_code": _extract_group(symbol, _FUTURE_PATTERN, 2),
    }


def expiry_date(expiry_code: str) -> str:
    """Convert an expiry code to a date.

    A monthly code like ``25FEB`` maps to the last Thursday of the month. A weekly code like ``25220`` maps to the
    date it encodes, or null if that date is invalid.
    """
    year = f"concat('20', left({expiry_code}, 2))"
    month_from_name = f"find_in_set(right({expiry_code}, 3), '{','.join(MONTH_NAMES)}')"
    month_from_code = f"instr('{MONTH_CODES}', substr({expiry_code}, 3, 1))"
    return f"""if(
        {month_from_name} > 0,
        next_day(last_day(make_date(int({year}), {month_from_name}, 1)) - 7, 'THURSDAY'),
        try_cast(concat({year}, '-', {month_from_code}, '-', right({expiry_code}, 2)) AS DATE)
    )"""


def equity_symbol(underlying: str) -> str:
    """Build the equity symbol for an underlying."""
    return f"concat('NSE:', {underlying}, '-EQ')"


def index_symbol(underlying: str) -> str:
    """Build the index symbol for an underlying."""
    return f"concat('NSE:', {underlying}, '-INDEX')"


def file_stem(symbol: str) -> str:
    """Build a symbol's archive file name, without the extension."""
    return f"replace({symbol}, ':', '_')"


def symbol_from_stem(stem: str) -> str:
    """Recover the symbol from an archive's file stem."""
    return f"if(contains({stem}, '_'), overlay({stem} PLACING ':' FROM instr({stem}, '_')), {stem})"


def candle_table_name(symbol: str) -> str:
    """Build a symbol's candle table name for a database with one table per symbol."""
    sanitized = f"regexp_replace(upper({symbol}), '[^A-Za-z0-9]', '_')"
    return f"left(regexp_replace({sanitized}, '^(?=[0-9])', 'sym_'), {MAX_TABLE_NAME_LENGTH})"


def tick_table_name(symbol: str) -> str:
    """Build a symbol's tick table name for a database with one table per symbol."""
    return rf"regexp_replace(translate({symbol}, ':-& ', '____'), r'^(?![\p{{L}}_])', 'symbol_')"
