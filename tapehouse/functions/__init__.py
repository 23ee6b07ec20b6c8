"""Spark SQL expression builders.

Most take and return SQL strings. Strings compose easily and are sent to the JVM in a single call,
which matters for the fifty-column projections of the tick tables.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select``, ``groupBy`` and ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build a null-safe ``IN`` predicate: true if ``value`` is in ``choices``, otherwise false."""
    return f"coalesce({value} IN ({', '.join(map(quoted, choices))}), false)"


def map_value(value: str, mapping: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression that looks up ``value`` in ``mapping``."""
    cases = " ".join(
        f"WHEN {quoted(source)} THEN {quoted(target)}"
        for source, target in mapping.items()
    )
    return f"CASE {value} {cases} ELSE {otherwise} END"


def matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels whose condition is true, preserving their order."""
    entries = ", ".join(
        f"if({condition}, {quoted(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"array_compact(array({entries}))"
