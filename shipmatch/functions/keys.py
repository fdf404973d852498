"""Extract order numbers and item tokens from order ids and parcel references."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rpad,
    rtrim,
    size,
    split,
    substring_index,
    transform,
    trim,
    when,
)

SEPARATOR = "_"
RETURN_KEYWORD = "retour"

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
# Capture groups: signed integer part, fractional part, exponent sign, exponent digits.
DECIMAL_PATTERN = r"\A([+-]?(?=\.?[0-9])[0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?)([0-9]++))?\z"
MAX_TRAILING_ZEROS = 18


def extract_prefix(text: Column | str) -> Column:
    """Return the text before the first separator, trimmed of spaces."""
    return trim(substring_index(text, SEPARATOR, 1))


def order_number(order_id: Column | str) -> Column:
    """Parse the prefix of an order id such as ``0100_A`` as a 64-bit integer, or return null."""
    prefix = extract_prefix(order_id)
    return when(prefix.rlike(INTEGER_PATTERN), prefix.try_cast("long"))


def order_id_error(order_id: Column | str) -> Column:
    """Return the parse error for an order id: ``not_integer`` or ``overflow``. Null for valid and null ids."""
    prefix = extract_prefix(order_id)
    overflows = prefix.isNotNull() & prefix.try_cast("long").isNull()
    return when(~prefix.rlike(INTEGER_PATTERN), "not_integer").when(
        overflows, "overflow"
    )


def parse_reference_number(reference: Column | str) -> Column:
    """Parse the order number at the start of a parcel reference, or return null.

    Spreadsheets reformat numbers, so ``100.0`` and ``1E2`` both parse as 100. The decimal point is shifted with
    string operations: a double would lose precision on long order numbers, and a decimal cast would accept fractions.
    """
    prefix = extract_prefix(reference)
    digits = rtrim(regexp_replace(prefix, DECIMAL_PATTERN, "$1$2"), lit("0"))
    # Insert a zero after the sign so that a missing exponent parses as 0.
    exponent = regexp_replace(prefix, DECIMAL_PATTERN, r"$3\0$4").try_cast("int")
    decimal_pos = length(regexp_extract(prefix, DECIMAL_PATTERN, 1)) + exponent.cast(
        "long"
    )
    is_integer = (decimal_pos - length(digits)).between(0, MAX_TRAILING_ZEROS)
    return (
        when(prefix.rlike(INTEGER_PATTERN), prefix.try_cast("long"))
        .when(~prefix.rlike(DECIMAL_PATTERN), None)
        .when(digits.isin("", "+", "-"), 0)
        .when(is_integer, rpad(digits, decimal_pos.cast("int"), "0").try_cast("long"))
    )


def item_tokens(reference: Column | str) -> Column:
    """Return the tokens after a reference's order number, untrimmed and including empty ones."""
    tokens = split(reference, SEPARATOR)
    return F.slice(tokens, 2, size(tokens))


def is_return(reference: Column | str) -> Column:
    """Check whether the reference indicates a customer return. False for null."""
    return coalesce(lower(reference).contains(RETURN_KEYWORD), lit(False))


def extract_numbers(text: Column | str) -> Column:
    """Return the distinct values of all digit sequences in the text that fit in a 64-bit integer."""
    matches = regexp_extract_all(text, lit("[0-9]+"), 0)
    return array_distinct(
        array_compact(transform(matches, lambda digits: digits.try_cast("long")))
    )
