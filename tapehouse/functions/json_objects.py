"""Strict JSON object parsing with Spark's built-in parser.

On its own, ``from_json`` is too permissive for external data: it ignores trailing content after the
first value, and coerces numbers and arrays to strings. Here the entire input must be a single JSON
object, a field is populated only if it has the expected JSON type, an invalid value nulls only its
own field, and duplicate keys resolve to the last value.

Clean input needs a single typed parse. Only ambiguous input is reparsed field by field as VARIANT.
"""

import secrets
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tapehouse.schemas import to_ddl

_PARSER_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_rejected')"
# Extra field in the parsed struct, alongside the requested ones. It is set when the input was reparsed.
_SENTINEL_KEY = "_end"
# Value of that field in the sentinel appended to the input. Random, so the input cannot spoof the sentinel.
_SENTINEL_VALUE = secrets.token_hex(8)


@dataclass(frozen=True)
class JsonField:
    """Parsing rules for a single JSON key.

    ``from_variant`` converts any JSON value to ``sql_type``. ``in_doubt`` checks whether a result of
    the typed parse may have been coerced from another JSON type.
    """

    sql_type: str
    from_variant: Callable[[str], str]
    in_doubt: Callable[[str], str] | None = None


def number(sql_type: str) -> JsonField:
    """Define a numeric field whose value must fit ``sql_type``, in any notation: 1000, 1000.0 and 1e3 are all integers.

    JSON strings retain their quotes, so they always fail the casts.
    """

    def parse_integer(value: str) -> str:
        integer = f"try_cast(try_cast(spelling AS DECIMAL(20, 0)) AS {sql_type})"
        is_exact = f"{integer} = try_cast(spelling AS DECIMAL(38, 18)) AND {integer} = try_cast(spelling AS DOUBLE)"
        return _let("spelling", f"to_json({value})", f"if({is_exact}, {integer}, NULL)")

    return JsonField(
        sql_type,
        (
            (lambda value: f"try_cast(to_json({value}) AS DOUBLE)")
            if sql_type == "DOUBLE"
            else parse_integer
        ),
    )


def _string_field(variant_types: str, ambiguous_pattern: str) -> JsonField:
    return JsonField(
        "STRING",
        lambda value: f"if(schema_of_variant({value}) RLIKE r'^({variant_types})', string({value}), NULL)",
        lambda text: rf"{text} RLIKE r'^(?:[\[{{]|(?:true|false|{ambiguous_pattern})$)'",
    )


def _parse_number_rows(value: str) -> str:
    cells = "try_cast(entry AS ARRAY<VARIANT>)"
    as_double = number("DOUBLE").from_variant("cell")
    all_numeric = f"forall({cells}, cell -> cell IS NULL OR is_variant_null(cell) OR {as_double} IS NOT NULL)"
    return (
        f"transform(try_cast({value} AS ARRAY<VARIANT>), "
        f"entry -> if({all_numeric}, transform({cells}, cell -> {as_double}), NULL))"
    )


# A JSON string.
TEXT = _string_field("STRING", r"-?\d[-+.\deE]*")
# A JSON string or integer, parsed as a string.
IDENTIFIER = _string_field(
    r"STRING|BIGINT|DECIMAL\((19|[23]\d),0\)", r"-?\d++[-+.\deE]+"
)
# An array of arrays of numbers and nulls. Invalid entries become null, preserving positions.
NUMBER_ROWS = JsonField("ARRAY<ARRAY<DOUBLE>>", _parse_number_rows)


def _field_types(fields: Mapping[str, JsonField]) -> dict[str, str]:
    return {key: field.sql_type for key, field in fields.items()}


def _convert_fields(
    fields: Mapping[str, JsonField], get_variant: Callable[[str], str]
) -> str:
    return ", ".join(
        f"'{key}', {field.from_variant(get_variant(key))}"
        for key, field in fields.items()
    )


def _any_field_ambiguous(fields: Mapping[str, JsonField], struct: str) -> str:
    conditions = [
        field.in_doubt(f"{struct}.{key}")
        for key, field in fields.items()
        if field.in_doubt
    ]
    return f"({' OR '.join(conditions or ['false'])})"


def nested_field(fields: Mapping[str, JsonField]) -> JsonField:
    """Define a field that parses a nested object as a struct."""

    def from_variant(value: str) -> str:
        struct_args = _convert_fields(
            fields, lambda key: f"try_variant_get({value}, '$.{key}')"
        )
        return f"named_struct({struct_args})"

    return JsonField(
        f"STRUCT<{to_ddl(_field_types(fields))}>",
        from_variant,
        lambda struct: _any_field_ambiguous(fields, struct),
    )


def object_type(fields: Mapping[str, JsonField]) -> str:
    """Return the SQL type of the column added by ``with_json_struct``."""
    return f"STRUCT<{to_ddl(_field_types(fields) | {_SENTINEL_KEY: 'STRING'})}>"


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so it is evaluated once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_typed(json_col: str, fields: Mapping[str, JsonField]) -> str:
    """Parse ``json_col`` as a struct; null unless the entire input is one object with unambiguous field types.

    A sentinel appended to the input forces the parser to consume all of it. Any trailing content
    then causes a syntax error or displaces the sentinel.
    """
    wrapped = f"""concat('{{"_whole":[', {json_col}, ',{{"{_SENTINEL_KEY}":"{_SENTINEL_VALUE}"}}]}}')"""
    parsed = f"from_json({wrapped}, '_whole ARRAY<{object_type(fields)}>, _rejected STRING', {_PARSER_OPTIONS})"
    payload = "get(doc._whole, 0)"
    sentinel = "get(doc._whole, 1)"
    is_valid = f"doc._rejected IS NULL AND size(doc._whole) = 2 AND {sentinel}.{_SENTINEL_KEY} = '{_SENTINEL_VALUE}'"
    return _let(
        "doc",
        parsed,
        f"if({is_valid} AND {_any_field_ambiguous(fields, payload)} IS NOT TRUE, {payload}, NULL)",
    )


def is_object(json_col: str) -> str:
    """Check whether ``json_col`` is exactly one JSON object; false for null input."""
    return f"({_parse_typed(json_col, {})} IS NOT NULL)"


def _parse_via_variant(json_col: str, fields: Mapping[str, JsonField]) -> str:
    variant_struct = (
        f"from_json({json_col}, '{to_ddl(dict.fromkeys(fields, 'VARIANT'))}')"
    )
    typed_struct = f"named_struct({_convert_fields(fields, lambda key: f'doc.{key}')}, '{_SENTINEL_KEY}', '')"
    return (
        f"if({is_object(json_col)}, {_let('doc', variant_struct, typed_struct)}, NULL)"
    )


def with_json_struct(
    df: DataFrame, json_col: str, fields: Mapping[str, JsonField], struct_col: str
) -> DataFrame:
    """Add ``struct_col`` with the top-level keys in ``fields``; it is null unless ``json_col`` is a JSON object."""
    # The generator blocks predicate pushdown, which would otherwise repeat the parse in every filter.
    parsed = f"coalesce({_parse_typed(json_col, fields)}, {_parse_via_variant(json_col, fields)})"
    return df.selectExpr("*", f"explode(array({parsed})) AS {struct_col}")


def may_have_present_nulls(json_col: str, struct_col: str) -> str:
    """Check whether the ``with_json_struct`` result may be null for keys present in ``json_col``.

    If false, every null in the struct corresponds to a missing key.
    """
    return f"({struct_col}.{_SENTINEL_KEY} IS NOT NULL OR contains({json_col}, 'null'))"


def with_json_fields(
    df: DataFrame, json_col: str, fields: Mapping[str, JsonField]
) -> DataFrame:
    """Add ``is_object`` and one column per top-level key in ``fields``, parsed from ``json_col``."""
    return with_json_struct(df, json_col, fields, "_object").selectExpr(
        "* EXCEPT (_object)",
        "_object IS NOT NULL AS is_object",
        f"_object.* EXCEPT ({_SENTINEL_KEY})",
    )


def filter_non_objects(df: DataFrame, json_col: str) -> DataFrame:
    """Return the rows where ``json_col`` is null or not a single JSON object."""
    flagged_df = df.selectExpr(
        "*", f"explode(array({is_object(json_col)})) AS _is_object"
    )
    return flagged_df.filter("NOT _is_object").drop("_is_object")
