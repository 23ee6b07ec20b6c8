"""Data quality checks for numeric values, bars and order books."""

from tapehouse.schemas import BAR_VALUE_COLUMNS


def is_finite(value: str) -> str:
    """Check whether ``value`` is finite; null for null input. NaN fails because Spark orders it above infinity."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Return ``value`` if it is finite, otherwise null."""
    return f"if({is_finite(value)}, {value}, NULL)"


IS_VALID_BAR = " AND ".join(
    [
        "low > 0 AND volume >= 0",
        "low <= open AND open <= high AND low <= close AND close <= high",
        *map(is_finite, BAR_VALUE_COLUMNS),
    ]
)

HAS_VALID_PRICE = f"ltp > 0 AND {is_finite('ltp')}"

IS_TWO_SIDED_BOOK = f"0 < bid_price1 AND bid_price1 < ask_price1 AND {is_finite('ask_price1')} AND bid_size1 > 0 AND ask_size1 > 0"
