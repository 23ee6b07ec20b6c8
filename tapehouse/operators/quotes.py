"""Latest quotes, as-of lookups, order book snapshots and minute bars from the raw feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import clock, aliased_columns
from tapehouse.functions.quality import is_finite
from tapehouse.operators import feed
from tapehouse.operators.feed import ORDER, POSITION
from tapehouse.operators.joins import as_of_join, lookup_join, get_latest_records
from tapehouse.schemas import BOOK_LEVELS, BOOK_SIDES, DEPTH_FIELDS

# Fields returned alongside the last traded price by the quote board and by quote lookups.
BOARD_FIELDS = (
    "ch",
    "chp",
    "open_price",
    "high_price",
    "low_price",
    "prev_close_price",
    "bid_price",
    "ask_price",
    "vol_traded_today",
)
LOOKUP_FIELDS = ("bid_price", "ask_price", "vol_traded_today")
DAY_FIELDS = ("open_price", "high_price", "low_price", "ltp", "vol_traded_today")

MAX_TRADE_AGE_SECONDS = 600


def board(messages: DataFrame) -> DataFrame:
    """Return the latest priced quote per symbol, by arrival order. Supports streaming in update mode."""
    return get_latest_records(
        feed.priced_quotes(feed.with_epoch(messages), *BOARD_FIELDS),
        ["symbol"],
        by=ORDER,
    )


def lookup_requested_quotes(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the last quote to arrive as of the request time, for each symbol in a request's comma-separated list."""
    symbols_expr = "array_distinct(array_remove(transform(split(symbols, ','), entry -> trim(entry)), ''))"
    requested_symbols = requests.selectExpr(
        "request_id", f"explode({symbols_expr}) AS symbol", "requested_at AS recv_ts"
    )
    matched = as_of_join(
        requested_symbols,
        feed.deduplicate_messages(feed.priced_quotes(messages, *LOOKUP_FIELDS)),
        "symbol",
        "recv_ts",
        probe_id="request_id",
        fact_id="seq",
        rank=["seq"],
        n_rows=requested_symbols.select("recv_ts")
        .union(messages.select("recv_ts"))
        .count(),
        costly=True,
    )
    return matched.select(
        "request_id",
        "symbol",
        *(f"match.{name}" for name in ("seq", "recv_ts", "ltp", *LOOKUP_FIELDS)),
    )


def depth_snapshot(messages: DataFrame) -> DataFrame:
    """Return each symbol's latest order book, one row per side and level, with daily stats from its latest quote."""
    # Only the latest messages per symbol are fully decoded.
    candidates = feed.decode(messages).filter(
        f"{feed.HAS_SYMBOL} AND type IN ('sf', 'dp')"
    )
    latest_messages = candidates.groupBy("symbol").agg(
        *aliased_columns(
            seq="max(seq) FILTER (WHERE type = 'dp')",
            message="max_by(message, seq) FILTER (WHERE type = 'dp')",
            quote="max_by(message, seq) FILTER (WHERE type = 'sf')",
        )
    )
    books = feed.decode(
        latest_messages.filter("seq IS NOT NULL").drop("symbol"), DEPTH_FIELDS
    )
    level_structs = ", ".join(
        f"named_struct('side', '{side}', 'depth_level', {level}, 'seq', seq, 'price', {side}_price{level}, "
        f"'size', {side}_size{level}, 'n_orders', {side}_order{level})"
        for side in BOOK_SIDES
        for level in BOOK_LEVELS
    )
    with_daily_stats = feed.decode(
        books.select(
            *aliased_columns(
                ticker="symbol", book=f"array({level_structs})", message="quote"
            )
        ),
        DAY_FIELDS,
    )
    return with_daily_stats.selectExpr("ticker AS symbol", "inline(book)", *DAY_FIELDS)


def trade_reports(messages: DataFrame) -> DataFrame:
    """Return the quotes that report a recent trade, with the trade time as ``ts``."""
    decoded = feed.decode(
        feed.with_epoch(messages),
        ["ltp", "last_traded_time", "vol_traded_today", "last_traded_qty"],
    )
    trade_age_expr = clock.seconds_since_epoch_time("last_traded_time", "recv_ts")
    return decoded.filter(
        f"type = 'sf' AND {feed.HAS_SYMBOL} AND ltp > 0 AND abs({trade_age_expr}) <= {MAX_TRADE_AGE_SECONDS}"
    ).selectExpr(
        "symbol",
        "timestamp_seconds(last_traded_time) AS ts",
        *ORDER,
        "vol_traded_today",
        "ltp",
        "last_traded_qty",
    )


def minute_candles(reports: DataFrame) -> DataFrame:
    """Aggregate ``trade_reports`` into one-minute OHLCV bars.

    Quotes repeat the last trade, so each trade is deduplicated to its first report.
    """
    trades = reports.groupBy("symbol", "ts", "vol_traded_today").agg(
        *aliased_columns(
            first="min(struct(epoch, seq, ltp, coalesce(last_traded_qty, 0) AS quantity))"
        )
    )
    trades = trades.select("symbol", "ts", "first.*")
    bars = trades.groupBy(
        "symbol", *aliased_columns(minute=clock.period_start("ts", clock.MINUTE))
    ).agg(
        *aliased_columns(
            open="min_by(ltp, struct(ts, epoch, seq))",
            high="max(ltp)",
            low="min(ltp)",
            close="max_by(ltp, struct(ts, epoch, seq))",
            volume="double(sum(quantity))",
            n_trades="count(*)",
        )
    )
    return bars.withColumnRenamed("minute", "ts")


def price_points(messages: DataFrame) -> DataFrame:
    """Return the feed's positive last traded prices, with the receive time as ``ts``."""
    return (
        feed.quotes(feed.with_epoch(messages))
        .filter("ltp > 0")
        .selectExpr("symbol", "recv_ts AS ts", *ORDER, "ltp")
    )


def price_swings(
    points: DataFrame, minutes: int = 5, basis_points: int = 50
) -> DataFrame:
    """Return the sliding windows (one-minute slide) in which ``price_points`` span at least ``basis_points``."""
    per_minute = (
        feed.deduplicate_messages(points)
        .groupBy(
            "symbol", *aliased_columns(minute=clock.period_start("ts", clock.MINUTE))
        )
        .agg(*aliased_columns(low="min(ltp)", high="max(ltp)", n_quotes="count(*)"))
    )
    return (
        per_minute.groupBy(
            "symbol", F.window("minute", f"{minutes} minutes", "1 minute")
        )
        .agg(
            *aliased_columns(low="min(low)", high="max(high)", n_quotes="sum(n_quotes)")
        )
        # Compare prices in whole hundredths to avoid floating-point error.
        .filter(
            f"10000 * (round(high * 100) - round(low * 100)) >= {basis_points} * round(low * 100)"
        )
        .selectExpr("symbol", "window.start AS period_start", "low", "high", "n_quotes")
    )


def min_thresholds(rules: DataFrame) -> DataFrame:
    """Return the lowest finite threshold per symbol."""
    return (
        rules.filter(is_finite("threshold"))
        .groupBy("symbol")
        .agg(*aliased_columns(threshold="min(threshold)"))
    )


def first_crossings(quotes: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return as ``stop`` the position of each symbol's first quote strictly above its ``min_thresholds`` value."""
    above_threshold = lookup_join(quotes, thresholds, ["symbol"], "inner").filter(
        "ltp > threshold"
    )
    return above_threshold.groupBy("symbol").agg(
        *aliased_columns(stop=f"min({POSITION})")
    )


def take_until_crossing(quotes: DataFrame, crossings: DataFrame) -> DataFrame:
    """Return each symbol's quotes up to and including its first crossing, which is flagged ``stopped``."""
    return (
        lookup_join(quotes, crossings, ["symbol"])
        .filter(f"stop IS NULL OR {POSITION} <= stop")
        .select(*quotes.columns, *aliased_columns(stopped=f"{POSITION} <=> stop"))
    )
