"""Strict JSON parsing and typed access to JSON values, all within the JVM.

Spark's parsers stop after the first value and ignore trailing content. Each input is therefore
wrapped in a two-element array that ends with a sentinel. The sentinel is only parsed as the second
element if the input was exactly one complete value.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.casts import TIMESTAMP_PATTERN, finite_or_null
from tripflow.functions.sql_text import schema_ddl
from tripflow.schemas import ColumnTypes

_SENTINEL_KEY = "end_5d1c9e"
_SENTINEL_RECORD = f'{{"{_SENTINEL_KEY}":true}}'
_PLAIN_KEY = re.compile(r"\w+", re.ASCII)
_UNLIMITED_LENGTH_OPTIONS = {"maxStringLen": 2**31 - 1, "maxNumLen": 2**31 - 1}

# For integers that overflow a bigint and would lose precision as a double.
LARGE_INTEGER_TYPE = "decimal(38,0)"

# Declared type that reads a JSON number as a string, preserving all its digits.
NUMERIC_STRING_TYPE = "number"

# Maps the prefix of a variant's underlying Spark type to its JSON type.
_TYPE_BY_VARIANT_PREFIX = {
    "BIG": "bigint",
    "DEC": "double",
    "DOU": "double",
    "BOO": "boolean",
    "STR": "string",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "array",
}


def _null_unless(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Return ``when(condition(value), value)``, evaluating ``value`` only once."""
    return F.get(F.filter(F.array(value), condition), 0)


def parse_document(text: Column) -> Column:
    """Parse a string into a variant, returning null unless it is exactly one complete JSON value.

    The fast parser has fixed limits on string and number length. Input it rejects is reparsed without those limits.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL_KEY}"]')))
    validated = _null_unless(
        pair,
        lambda parsed: F.try_variant_get(parsed, "$[1]", "string") == _SENTINEL_KEY,
    )
    fallback = _parse_with_sentinel(
        text,
        "variant",
        f'"{_SENTINEL_KEY}"',
        lambda x: x.cast("string") == _SENTINEL_KEY,
        False,
    )
    return F.coalesce(F.variant_get(validated, "$[0]", "variant"), fallback)


def parse_objects(text: Column) -> Column:
    """Parse a complete JSON array of objects into an array of variants, returning null for any other input."""
    return _null_unless(
        variant_to_array(parse_document(text)),
        lambda items: F.forall(items, lambda x: variant_to_map(x).isNotNull()),
    )


def parse_record(
    text: Column, fields: ColumnTypes, *, allow_nan: bool = False
) -> Column:
    """Parse one complete JSON object into a struct for :func:`get_record_field`; any other input gives null.

    Keys are case-sensitive. Parsing directly into the declared types is much faster than using
    variants, but cannot distinguish a type mismatch from malformed JSON. Only the inputs that fail
    this fast path are reparsed as variants.
    """

    def parse_as(types: ColumnTypes) -> Column:
        return _parse_with_sentinel(
            text,
            _record_type(types),
            _SENTINEL_RECORD,
            lambda x: x[_SENTINEL_KEY],
            allow_nan,
        )

    as_variants = F.array(parse_as(dict.fromkeys(fields, "variant")))
    return F.coalesce(
        parse_as(_get_parser_types(fields)),
        F.transform(as_variants, lambda record: _cast_to_parser_types(record, fields))[
            0
        ],
    )


def parse_records(text: Column, fields: ColumnTypes) -> Column:
    """Parse a complete JSON array of objects using the rules of :func:`parse_record`."""

    def parse_as(types: ColumnTypes) -> Column:
        array_type = f"array<{_record_type(types)}>"
        return _parse_with_sentinel(
            text,
            array_type,
            f"[{_SENTINEL_RECORD}]",
            lambda x: F.get(x, 0)[_SENTINEL_KEY],
            False,
        )

    as_variants = parse_as(dict.fromkeys(fields, "variant"))
    records = F.coalesce(
        parse_as(_get_parser_types(fields)),
        F.transform(as_variants, lambda record: _cast_to_parser_types(record, fields)),
    )
    return _null_unless(
        records, lambda items: F.forall(items, lambda record: record.isNotNull())
    )


def _record_type(types: ColumnTypes) -> str:
    return f"struct<{schema_ddl({**types, _SENTINEL_KEY: 'boolean'})}>"


def _get_parser_types(fields: ColumnTypes) -> dict[str, str]:
    """Return the type to parse each field as.

    With the declared types, the parser would coerce any value to a string and accept loose timestamp formats.
    """
    overrides = {
        "timestamp_ntz": "string",
        "string": "variant",
        NUMERIC_STRING_TYPE: "variant",
    }
    return {
        key: overrides.get(type_name, type_name) for key, type_name in fields.items()
    }


def _cast_to_parser_types(record: Column, fields: ColumnTypes) -> Column:
    """Convert a struct of variants to the types returned by :func:`_get_parser_types`."""
    values = [
        (
            record[key]
            if parser_type == "variant"
            else get_typed_value(record[key], parser_type)
        ).alias(key)
        for key, parser_type in _get_parser_types(fields).items()
    ]
    return F.when(
        record.isNotNull(),
        F.struct(*values, record[_SENTINEL_KEY].alias(_SENTINEL_KEY)),
    )


def _parse_with_sentinel(
    text: Column,
    type_name: str,
    sentinel: str,
    is_sentinel: Callable[[Column], Column],
    allow_nan: bool,
) -> Column:
    # Spark only reports a partially parsed value through the corrupt record column of a top-level struct.
    options = {
        "allowSingleQuotes": False,
        "allowNonNumericNumbers": allow_nan,
        "columnNameOfCorruptRecord": "error",
    }
    wrapped = F.concat(F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f",{sentinel}]}}"))
    parsed = F.from_json(
        wrapped,
        f"{_SENTINEL_KEY} array<{type_name}>, error string",
        options | _UNLIMITED_LENGTH_OPTIONS,
    )
    validated = _null_unless(
        parsed,
        lambda result: result["error"].isNull()
        & is_sentinel(F.get(result[_SENTINEL_KEY], 1)),
    )
    return F.get(validated[_SENTINEL_KEY], 0)


def get_record_field(record: Column, key: str, type_name: str) -> Column:
    """Return a declared field of a parsed record, or null if it is missing, NaN or of the wrong type."""
    value = record[key]
    if type_name == "timestamp_ntz":
        return parse_time(value)
    if type_name in ("string", NUMERIC_STRING_TYPE):
        return get_typed_value(value, type_name)
    return finite_or_null(value) if type_name == "double" else value


def variant_to_map(node: Column) -> Column:
    """Convert a JSON object to a map of variants, returning null for any other value."""
    return F.try_variant_get(node, "$", "map<string,variant>")


def variant_to_array(node: Column) -> Column:
    """Convert a JSON array to an array of variants, returning null for any other value."""
    return F.try_variant_get(node, "$", "array<variant>")


def get_nested_value(node: Column, keys: Sequence[str]) -> Column:
    """Return the nested value at the case-sensitive path ``keys``, or null if the path does not exist."""
    if keys and all(_PLAIN_KEY.fullmatch(key) for key in keys):
        return F.variant_get(node, ".".join(["$", *keys]), "variant")
    for key in keys:
        node = F.try_element_at(variant_to_map(node), F.lit(key))
    return node


def parse_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for any other string."""
    return F.when(
        text.rlike(rf"\A{TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def get_typed_value(node: Column, type_name: str) -> Column:
    """Extract a JSON value as one of the scalar types of :func:`infer_json_type`, or null on a type mismatch.

    Integers are valid doubles. Unlike a cast, this never implicitly converts between strings and numbers.
    """
    if type_name == "timestamp_ntz":
        return parse_time(F.try_variant_get(node, "$", "string"))
    if type_name == NUMERIC_STRING_TYPE:
        return F.when(
            finite_or_null(get_typed_value(node, "double")).isNotNull(),
            node.cast("string"),
        )
    if type_name == LARGE_INTEGER_TYPE:
        is_large_integer = F.schema_of_variant(node).isin(
            [f"DECIMAL({precision},0)" for precision in range(19, 39)]
        )
        return F.when(is_large_integer, F.try_variant_get(node, "$", type_name))
    accepted_types = {"double", "bigint"} if type_name == "double" else {type_name}
    type_matches = _variant_type_prefix(node).isin(
        [
            prefix
            for prefix, name in _TYPE_BY_VARIANT_PREFIX.items()
            if name in accepted_types
        ]
    )
    return F.when(type_matches, F.try_variant_get(node, "$", type_name))


def infer_json_type(node: Column) -> Column:
    """Infer the type name of a JSON value.

    Returns ``bigint``, ``double``, ``boolean``, ``timestamp_ntz``, ``string``, ``null``, ``object`` or ``array``.
    A ``bigint`` has no decimal point or exponent and fits in 64 bits; other numbers are ``double``.
    """
    json_type = F.create_map(
        *(F.lit(text) for pair in _TYPE_BY_VARIANT_PREFIX.items() for text in pair)
    )[_variant_type_prefix(node)]
    is_timestamp = (json_type == "string") & get_typed_value(
        node, "timestamp_ntz"
    ).isNotNull()
    return F.when(is_timestamp, "timestamp_ntz").otherwise(json_type)


def _variant_type_prefix(node: Column) -> Column:
    return F.substring(F.schema_of_variant(node), 1, 3)
