"""Pure-Python reference implementation of tick fusion, and a synthetic feed with partial and malformed messages."""

import json
import random
from collections import Counter

from tapehouse.schemas import TICK_FIELDS
from tests.support import after_open, message

EQUITY = "NSE:A-EQ"
FUTURE = "NSE:A25MARFUT"
INDEX = "NSE:A-INDEX"
_FUTURE_KEYS = {
    "ltp",
    "vol_traded_today",
    "last_traded_time",
    "bid_price",
    "ask_price",
    "bid_size",
    "ask_size",
    "last_traded_qty",
}
_INDEX_KEYS = {"ltp", "prev_close_price", "ch", "chp"}


def _is_complete(symbol, record, last_type):
    if symbol.endswith("-INDEX"):
        return _INDEX_KEYS <= set(record)
    if symbol.endswith("FUT"):
        return last_type == "sf" and _FUTURE_KEYS <= set(record)
    return {
        "ltp",
        "vol_traded_today",
        "last_traded_time",
    } & set(record) and {
        "bid_price1",
        "ask_price1",
        "bid_size1",
    } & set(record)


def fuse_ticks(rows, suffix):
    """Merge partial messages into tick dictionaries for the symbols ending in ``suffix``."""
    pending, tick_counts, ticks = {}, Counter(), []
    for seq, recv_ts, text in sorted(set(rows), key=lambda row: row[0]):
        try:
            fields = json.loads(text)
        except (TypeError, ValueError):
            continue
        symbol = fields["symbol"]
        message_type = fields.get("type")
        is_relevant = (
            message_type not in ("cn", "ful", "sub")
            if suffix == "-INDEX"
            else message_type in ("sf", "dp")
        )
        if not symbol.endswith(suffix) or not is_relevant:
            continue
        record, seqs = pending.setdefault(symbol, ({}, []))
        record.update(fields)
        seqs.append(seq)
        if _is_complete(symbol, record, message_type):
            del pending[symbol]
            tick_counts[symbol] += 1
            type_mapping = {} if suffix == "-EQ" else {"sf": "market", "if": "index"}
            tick = {
                name: record[name] if isinstance(record.get(name), int) else None
                for name in TICK_FIELDS
            }
            tick |= {
                "symbol": symbol,
                "id": tick_counts[symbol],
                "type": type_mapping.get(record.get("type"), record.get("type")),
            }
            ticks.append(
                tick
                | {
                    "first_seq": seqs[0],
                    "n_messages": len(seqs),
                    "seq": seq,
                    "recv_ts": recv_ts,
                }
            )
    return ticks


def ticks_to_rows(ticks, columns):
    return [tuple(tick[name] for name in columns) for tick in ticks]


def random_feed(seed, n_messages):
    rng = random.Random(seed)
    keys = sorted(
        _FUTURE_KEYS | _INDEX_KEYS | {"bid_price1", "ask_size5", "open_price"}
    )
    rows = []
    for seq in range(n_messages):
        fill_rate = rng.choice([0.05, 0.2, 0.5])
        fields = {
            key: rng.choice([seq] * 8 + [None, "NA"])
            for key in keys
            if rng.random() < fill_rate
        }
        fields["symbol"] = rng.choice(
            [EQUITY, FUTURE, INDEX] * 5
            + ["NSE:B-EQ", "NSE:B25MARFUT", "NSE:B-INDEX", ""]
        )
        if rng.random() < 0.95:
            fields["type"] = rng.choice(
                ["sf", "sf", "sf", "dp", "dp", "if", "cn", "hb", None]
            )
        rows.append(message(seq, **fields))
        if rng.random() < 0.05:
            rows.append(rng.choice(rows))
    return [
        *rows,
        (n_messages, after_open(0), None),
        (n_messages + 1, after_open(0), f'{{"symbol": "{EQUITY}", "ltp"'),
    ]
