"""Build symbol universes from the broker's instrument master files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tapehouse.functions import aliased_columns, quoted, tickers
from tapehouse.functions.json_objects import is_object
from tapehouse.operators.joins import lookup_join
from tapehouse.operators.timeline import Timeline, position, total

KINDS = ("equity", "index", "future", "option")

_PROCESSING_ORDER = ("first_seen", "symbol")


def _repair_json(masters: DataFrame) -> DataFrame:
    """Add ``document``: the body with missing outer braces restored, or null if it is still not a JSON object."""
    trimmed = r"regexp_replace(body, r'(?U)\A\s+|(?<!\s)\s++\z', '')"
    without_trailing_comma = (
        "if(endswith(text, ','), left(text, length(text) - 1), text)"
    )
    with_braces = "concat(if(startswith(text, '{'), '', '{'), text, if(endswith(text, '}'), '', '}'))"
    # The last value may itself end in a brace, masking a missing outer brace.
    with_extra_brace = "concat(text, '}')"
    repaired = f"CASE WHEN {is_object('text')} THEN text WHEN {is_object(with_extra_brace)} THEN {with_extra_brace} END"
    return (
        masters.selectExpr("* EXCEPT (body)", f"{trimmed} AS text")
        .selectExpr("* EXCEPT (text)", f"{without_trailing_comma} AS text")
        .selectExpr("* EXCEPT (text)", f"{with_braces} AS text")
        .selectExpr("* EXCEPT (text)", f"explode(array({repaired})) AS document")
    )


def scan_masters(masters: DataFrame) -> DataFrame:
    """Return the distinct tickers of each master file, numbered from 0 in file order."""
    symbols_expr = (
        "posexplode(array_distinct(json_object_keys(document))) AS (pos, symbol)"
    )
    return _repair_json(masters).selectExpr("file_id", "segment", symbols_expr)


def unreadable_masters(masters: DataFrame) -> DataFrame:
    """Return the master files that are still invalid after repair and therefore yield no symbols."""
    return _repair_json(masters).filter("document IS NULL").drop("document")


def listed(masters: DataFrame, *kinds: str) -> DataFrame:
    """Return ``symbol``, ``kind`` and ``first_seen`` for each listed symbol of the given kinds (default: all).

    Jobs process options in name order and all other kinds in file order, so
    ``first_seen`` is null for options.
    """
    return (
        scan_masters(masters)
        .select(
            "*", *aliased_columns(kind=tickers.instrument_kind("segment", "symbol"))
        )
        .filter(f"kind IN ({', '.join(map(quoted, kinds or KINDS))})")
        .groupBy("symbol", "kind")
        .agg(
            *aliased_columns(
                first_seen="min(if(kind = 'option', NULL, struct(file_id, pos)))"
            )
        )
    )


def assign_processing_order(symbols: DataFrame) -> DataFrame:
    """Number ``listed`` symbols within their kind (``place``) and in feed order (``feed_place``).

    The feed lists indices first, then futures.
    """
    queued = symbols.select(
        "*",
        *aliased_columns(
            queue="if(kind = 'future', 'index', kind)", is_future="kind = 'future'"
        ),
    )
    numbered = Timeline.of(
        queued, ["queue"], ["is_future", *_PROCESSING_ORDER]
    ).running(queue_place=position(), future_place=total("bigint(is_future)"))
    return numbered.rows.select(
        "symbol",
        "kind",
        *aliased_columns(
            place="if(is_future, future_place, queue_place)",
            feed_place="if(queue = 'index', queue_place, NULL)",
        ),
    )


def first_n_per_kind(symbols: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` listed symbols of each kind. Each task keeps only its local top ``n``."""
    row_number_expr = (
        f"row_number() OVER (PARTITION BY kind ORDER BY {', '.join(_PROCESSING_ORDER)})"
    )
    return symbols.selectExpr(
        "kind",
        f"{row_number_expr} AS place",
        "symbol",
        "if(kind = 'option', right(symbol, 2), NULL) AS side",
    ).filter(f"place <= {n}")


def count_coverage(symbols: DataFrame, stores: Mapping[str, DataFrame]) -> DataFrame:
    """Count listed symbols per kind and for ``all``: in total, in each named store, and missing from every store.

    A store is any table with a ``symbol`` column. A kind without symbols gets a row of zeros.
    """
    store_symbol_dfs = [
        df.select("symbol", *aliased_columns(kind="string(NULL)", store=quoted(name)))
        for name, df in stores.items()
    ]
    coverage = (
        reduce(
            DataFrame.unionByName,
            store_symbol_dfs,
            symbols.selectExpr("symbol", "kind", "string(NULL) AS store"),
        )
        .groupBy("symbol")
        .agg(
            *aliased_columns(kind_no=f"max(find_in_set(kind, '{','.join(KINDS)}'))"),
            *aliased_columns(
                **{name: f"bool_or(store <=> {quoted(name)})" for name in stores}
            ),
        )
        .filter("kind_no IS NOT NULL")
    )
    all_kinds = symbols.sparkSession.range(
        1, len(KINDS) + 1, numPartitions=1
    ).selectExpr("int(id) AS kind_no")
    return (
        coverage.unionByName(all_kinds, allowMissingColumns=True)
        .select(
            "*",
            *aliased_columns(
                kind=f"explode(array(elt(kind_no, {', '.join(map(quoted, KINDS))}), 'all'))"
            ),
        )
        .groupBy("kind")
        .agg(
            *aliased_columns(n_symbols="count(symbol)"),
            *aliased_columns(**{f"n_{name}": f"count_if({name})" for name in stores}),
            *aliased_columns(n_without=f"count_if(NOT ({' OR '.join(stores)}))"),
        )
    )


def summarize_unlisted_history(symbols: DataFrame, bar_times: DataFrame) -> DataFrame:
    """Return the bar count and time range of unlisted symbols per store, from distinct ``symbol, store, ts`` rows."""
    bar_stats = bar_times.groupBy("symbol", "store").agg(
        *aliased_columns(n_bars="count(*)", first_ts="min(ts)", last_ts="max(ts)")
    )
    return bar_stats.join(symbols, "symbol", "left_anti")


def parse_option_tickers(options: DataFrame) -> DataFrame:
    """Parse each option ticker by its grammar and, for legacy consumers, at fixed offsets.

    The ``slice_`` columns are correct only for five-letter underlyings.
    """
    parts = options.select(
        "symbol",
        *aliased_columns(
            **tickers.parse_option_symbol("symbol"), body="split_part(symbol, ':', 2)"
        ),
    )
    return parts.selectExpr(
        "symbol",
        "underlying IS NOT NULL AS parsed",
        "underlying",
        "expiry_code",
        f"{tickers.expiry_date('expiry_code')} AS expiry_date",
        "strike",
        "side",
        r"regexp_replace(left(body, 5), r'\P{L}', '') AS slice_name",
        "substr(body, 6, 5) AS slice_expiry",
        "substr(body, 11, length(body) - 12) AS slice_strike",
    )


def storage_names(symbols: DataFrame) -> DataFrame:
    """Return each symbol's file and table names, flagging those that collide with another symbol's."""
    name_exprs = {
        "file_stem": tickers.file_stem("symbol"),
        "candle_table": tickers.candle_table_name("symbol"),
        "tick_table": tickers.tick_table_name("symbol"),
    }
    # Tick tables are created with unquoted identifiers, so their names are case-insensitive.
    explode_expr = f"posexplode(array({name_exprs['file_stem']}, {name_exprs['candle_table']}, lower({name_exprs['tick_table']})))"
    symbol_names = (
        symbols.select("symbol")
        .filter("symbol != ''")
        .distinct()
        .selectExpr("symbol", f"{explode_expr} AS (sort, name)")
    )
    collisions = (
        symbol_names.groupBy("sort", "name")
        .agg(*aliased_columns(shared="count(*) > 1"))
        .filter("shared")
    )
    flag_exprs = {
        flag: f"bool_or(sort = {index} AND shared IS NOT NULL)"
        for index, flag in enumerate(("stem_shared", "candle_shared", "tick_shared"))
    }
    flagged = (
        lookup_join(symbol_names, collisions, ["sort", "name"])
        .groupBy("symbol")
        .agg(*aliased_columns(**flag_exprs))
    )
    return flagged.select("symbol", *aliased_columns(**name_exprs), *flag_exprs)
