"""Strict JSON parsing that preserves each value's original JSON type.

By itself, ``from_json`` does not distinguish the number 5 from the string "5", and it ignores
content after the first value. That hides the errors that validation needs to detect. This module
prefixes each string with a marker before parsing, so every value becomes a token whose first
character identifies its type. Clearly well-formed payloads, the common case, have a fast path.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    is_valid_utf8,
    length,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_faulty",
}
STRING_MARKER = "'"
# Captures a JSON string after its opening quote. An unterminated string extends to the end.
STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
# Token prefix for each JSON type. A decimal that overflows is rendered as a quoted infinity.
TOKEN_PATTERNS = {
    "decimal": r'-?[0-9]++[.eE]|"',
    "integer": r"-?[0-9]++\z",
    "string": STRING_MARKER,
    "boolean": "true|false",
    "array": r"\[",
    "object": r"\{",
}
# Matches a non-string JSON value that was coerced into a string field.
NON_STRING_PATTERN = r'\A(?:[\[{"]|(?:[-+.0-9eE]++|true|false)\z)'


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return get(transform(array(value), func), 0)


def parse_flat_object(payload: Column, field_types: Mapping[str, str]) -> Column:
    """Fast path: parse a payload that is unambiguously a flat JSON object with these field types.

    The struct's last field is the corrupt record column, which is null on success. A null struct
    does not mean that the payload is invalid, only that it needs ``parse_fields``.
    """
    text = payload.cast("string")
    ends_at_first_brace = (
        octet_length(substring_index(text, "}", 1)) == length(payload) - 1
    )
    flat_json = when(
        text.startswith("{") & ends_at_first_brace & is_valid_utf8(text), text
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in field_types.items())

    def valid_or_null(fields: Column) -> Column:
        string_cols = (
            fields[name] for name, dtype in field_types.items() if dtype == "string"
        )
        type_checks = (
            ~col.rlike(NON_STRING_PATTERN).eqNullSafe(True) for col in string_cols
        )
        return when(reduce(and_, type_checks, fields["_faulty"].isNull()), fields)

    return bind_once(
        from_json(flat_json, f"{schema}, _faulty string", STRICT_JSON_OPTIONS),
        valid_or_null,
    )


def parse_fields(payload: Column, names: Iterable[str]) -> Column:
    """Parse the named fields into a struct of tokens; null unless the payload is one JSON object.

    Names are case-sensitive, and the last value is used for duplicate keys. A missing or null
    field has a null token.
    """
    marked_schema = ", ".join(f"`{STRING_MARKER}{name}` string" for name in names)
    output_schema = marked_schema.replace(STRING_MARKER, "")
    tokens = _parse_with_sentinel(payload, f"struct<{marked_schema}, seal string>")
    return tokens.cast(f"struct<{output_schema}, seal string>")


def parse_members(payload: Column) -> Column:
    """Return each member's ``name`` and ``token`` in source order; null unless one JSON object."""
    return transform(
        map_entries(_parse_with_sentinel(payload, "map<string, string>")),
        lambda kv: struct(
            string_value(kv["key"]).alias("name"), kv["value"].alias("token")
        ),
    )


def _parse_with_sentinel(payload: Column, object_type: str) -> Column:
    """Parse the payload as the first element of an array whose second element is a sentinel.

    The sentinel is in second position only if the object has no trailing content. A payload cannot
    forge the sentinel, because all of its keys are prefixed with the string marker.
    """
    text = payload.cast("string")
    marked = regexp_replace(text, STRING_PATTERN, f'"{STRING_MARKER}$1')
    wrapped = concat(lit('{"pair": ['), marked, lit(', {"seal": "intact"}]}'))
    schema = f"pair array<{object_type}>, _faulty string"

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = (
            parsed["_faulty"].isNull() & get(parsed["pair"], 1)["seal"].isNotNull()
        )
        return when(is_valid, get(parsed["pair"], 0))

    return bind_once(
        from_json(when(is_valid_utf8(text), wrapped), schema, STRICT_JSON_OPTIONS),
        unwrap_if_valid,
    )


def has_json_type(token: Column, json_types: Iterable[str]) -> Column:
    """Check whether a token has one of the given ``TOKEN_PATTERNS`` types; null for null input."""
    return token.rlike(
        rf"\A(?:{'|'.join(TOKEN_PATTERNS[kind] for kind in json_types)})"
    )


def json_type(token: Column) -> Column:
    """Return a token's JSON type: a key of ``TOKEN_PATTERNS``, or the string ``null``."""
    matches = (when(has_json_type(token, [kind]), kind) for kind in TOKEN_PATTERNS)
    return coalesce(*matches, lit("null"))


def string_value(token: Column) -> Column:
    """Return a string token's text without the marker."""
    return substr(token, lit(len(STRING_MARKER) + 1))


def number_value(token: Column) -> Column:
    """Parse a numeric token as a double."""
    return btrim(token, lit('"')).try_cast("double")
