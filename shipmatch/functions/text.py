"""Normalize postcodes, names, storefront patterns and messages for comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    trim,
    upper,
    url_decode,
)

NO_MESSAGE = "(none)"


def _empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def clean_postcode(postcode: Column | str) -> Column:
    """Keep only the postcode's ASCII letters and digits, uppercased. Null if the result is empty."""
    return _empty_to_null(upper(regexp_replace(postcode, "[^A-Za-z0-9]+", "")))


def normalize_name(*parts: Column | str) -> Column:
    """Join and lowercase the name parts, trimming and collapsing spaces. Null if the result is empty."""
    return _empty_to_null(
        trim(regexp_replace(lower(concat_ws(" ", *parts)), " {2,}", " "))
    )


def fold_case(text: Column | str) -> Column:
    """Lowercase character by character. Plain ``lower`` expands a dotted I and maps sigma by its position."""
    return replace(lower(replace(text, lit("İ"), lit("i"))), lit("ς"), lit("σ"))


def to_like_pattern(pattern: Column | str) -> Column:
    """Convert a storefront pattern to a case-folded LIKE pattern. A backslash that escapes nothing is literal."""
    return regexp_replace(fold_case(pattern), r"(\\[%_\\])|(\\)", "$1$2$2")


def message_template(message: Column | str) -> Column:
    """Mask numbers and normalize whitespace so that equivalent error messages group together."""
    masked = regexp_replace(message, "[0-9]+", "#")
    return coalesce(
        _empty_to_null(trim(regexp_replace(masked, r"\s+", " "))), lit(NO_MESSAGE)
    )


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes in part of a URL path. Any other ``%``, and ``+``, are left unchanged."""
    return url_decode(
        replace(
            regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25"), lit("+"), lit("%2B")
        )
    )
