"""Order book metrics computed from a tick's market depth columns."""

from tapehouse.schemas import BOOK_LEVELS

MID_PRICE = "((bid_price1 + ask_price1) / 2)"
RELATIVE_SPREAD = f"((ask_price1 - bid_price1) / {MID_PRICE})"
BID_SHARE = "(bid_size1 / (bigint(bid_size1) + ask_size1))"
TOP_OF_BOOK_VALUE = "(bid_price1 * bid_size1 + ask_price1 * ask_size1)"


def side_size(side: str) -> str:
    """Sum the size across all levels of the ``bid`` or ``ask`` side, treating missing levels as zero."""
    return (
        "("
        + " + ".join(f"coalesce({side}_size{level}, 0L)" for level in BOOK_LEVELS)
        + ")"
    )


BOOK_SIZE = f"({side_size('bid')} + {side_size('ask')})"
