"""Strict parsing of the marketplace's JSON response bodies.

A body is valid only if it is exactly one well-formed JSON object. For duplicate keys, the last value is used.
Values are returned as strings: JSON strings unescaped, numbers verbatim, everything else as compact JSON.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
SENTINEL_FIELD = "_seal"
STRING_TOKEN_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
STRING_MARKER = "s"
# A parsed value matching this pattern can only have been a JSON string or integer.
PLAIN_ID_PATTERN = r"\A(?!true\z|false\z)[0-9A-Za-z_-]++\z"
# Anchored at the end of the previous match. Captures the skipped text and the next number that would parse as a double.
NEXT_INEXACT_NUMBER_PATTERN = (
    r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!-0)-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)(?=\s*+[,\]}])"
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def _parse_strict_object(body: Column, schema: str) -> Column:
    """Parse the body with ``schema``, returning null if it is malformed.

    ``from_json`` stops at the end of the first value, so it accepts trailing garbage. To detect that, the body is
    wrapped in an array and followed by a sentinel object containing its hash: the sentinel is parsed as the second
    element only if the body is exactly one value. ``from_json`` also recovers from some errors, but reports them
    in the corrupt record column.
    """
    body_hash = xxhash64(body).cast("string")
    wrapped_json = concat(
        lit('{"pair":['), body, lit(f',{{"{SENTINEL_FIELD}":"'), body_hash, lit('"}]}')
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(
            parsed.damaged.isNull()
            & (get(parsed.pair, 1)[SENTINEL_FIELD] == body_hash),
            get(parsed.pair, 0),
        )

    return _evaluate_once(
        from_json(
            wrapped_json, f"pair array<{schema}>, damaged string", STRICT_JSON_OPTIONS
        ),
        unwrap_if_valid,
    )


def _number_marker(body: Column) -> Column:
    """Build a marker that cannot collide with the body's content unless the body contains its own hash."""
    return concat(lit("#"), xxhash64(body).cast("string"), lit("#"))


def _quote_inexact_numbers(body: Column) -> Column:
    """Convert numbers that the parser would round or reformat into marker-delimited strings."""
    marker = _number_marker(body)
    replacement = concat(lit('$1"'), marker, lit("$2"), marker, lit('"'))
    return regexp_replace(body, lit(NEXT_INEXACT_NUMBER_PATTERN), replacement)


def _restore_numbers(value: Column, body: Column) -> Column:
    marker, quote = _number_marker(body), lit('"')
    restored = reduce(
        replace, (concat(quote, marker), concat(marker, quote), marker), value
    )
    return when(value.contains("#"), restored).otherwise(value)


def _parse_fields(body: Column, *names: str) -> Column:
    fields_ddl = ", ".join(f"`{name}`: string" for name in (*names, SENTINEL_FIELD))
    return _parse_strict_object(body, f"struct<{fields_ddl}>")


def parse_json_fields(body: Column, *names: str) -> Column:
    """Return a struct of the named top-level fields, or null if the body is not a JSON object."""

    def restore_fields(fields: Column) -> Column:
        values = (_restore_numbers(fields[name], body).alias(name) for name in names)
        return when(fields.isNotNull(), struct(*values))

    return _evaluate_once(
        _evaluate_once(
            _quote_inexact_numbers(body), lambda quoted: _parse_fields(quoted, *names)
        ),
        restore_fields,
    )


def parse_json_entries(body: Column) -> Column:
    """Return all top-level entries as an array of ``(key, value)``, or null if the body is not a JSON object."""

    def deduplicate_keys(parsed: Column) -> Column:
        keys = map_keys(parsed)
        entries = map_entries(parsed)
        last_entries = F.filter(
            entries,
            lambda entry, i: ~array_contains(
                F.slice(keys, i + 2, size(keys)), entry.key
            ),
        )
        return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
            last_entries
        )

    def restore_entry(entry: Column) -> Column:
        return struct(
            entry.key.alias("key"), _restore_numbers(entry.value, body).alias("value")
        )

    def parse(quoted: Column) -> Column:
        entries = _evaluate_once(
            _parse_strict_object(quoted, "map<string, string>"), deduplicate_keys
        )
        return _evaluate_once(
            entries,
            lambda x: when(quoted == body, x).otherwise(transform(x, restore_entry)),
        )

    return _evaluate_once(_quote_inexact_numbers(body), parse)


def add_string_markers(body: Column) -> Column:
    """Prefix every string and key with a marker, so ``"true"`` and ``true`` remain distinct after parsing."""
    return regexp_replace(body, STRING_TOKEN_PATTERN, f'"{STRING_MARKER}$1')


def strip_string_marker(text: Column) -> Column:
    """Remove the marker that ``add_string_markers`` added to a key or string."""
    return substr(text, lit(len(STRING_MARKER) + 1))


def json_type(marked_value: Column) -> Column:
    """Return the JSON type of a value parsed from the output of ``add_string_markers``."""
    first_char = substring(marked_value, 1, 1)
    return (
        when(first_char.isNull(), "null")
        .when(first_char == STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def extract_identifier(body: Column, name: str) -> Column:
    """Return a struct whose ``text`` is field ``name`` if that is an integer or a non-empty string, else null.

    The struct itself is null if the body is not a JSON object. Only ids that do not match ``PLAIN_ID_PATTERN``
    require a second parse.
    """
    marked_value = _parse_fields(add_string_markers(body), STRING_MARKER + name)[
        STRING_MARKER + name
    ]

    def validate_id(fields: Column) -> Column:
        text = fields[name]
        is_valid = when(
            text != "",
            text.rlike(PLAIN_ID_PATTERN) | marked_value.startswith(STRING_MARKER),
        )
        return when(fields.isNotNull(), struct(when(is_valid, text).alias("text")))

    return _evaluate_once(_parse_fields(body, name), validate_id)
