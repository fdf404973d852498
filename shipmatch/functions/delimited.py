"""Parse the carrier's export format: ``;``-delimited fields, optional double quotes, LF or CRLF line endings.

Each file has its own header. Spark's CSV reader applies one schema by position to the whole scan and
does not provide record numbers, so the text is parsed with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

# Field values treated as null, whether quoted or not.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
BYTE_ORDER_MARK = "\ufeff"
BLANK_CHARS = " \t\r"

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r"(?:[^;\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+{_UNQUOTED_PATTERN}'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_CLOSED_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")){_UNQUOTED_PATTERN}'
_CLOSED_FIELDS_PATTERN = rf"{_CLOSED_FIELD_PATTERN}(?:;{_CLOSED_FIELD_PATTERN})*+"
# Matches a record with no unclosed quotes, including its line ending.
COMPLETE_RECORD_PATTERN = rf'[^"\n]*+\n|{_CLOSED_FIELDS_PATTERN}\r?\n'


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def is_blank(line: Column) -> Column:
    return btrim(line, lit(BLANK_CHARS)) == ""


def first_non_blank_line(text: Column) -> Column:
    """Return a file's first non-blank line without its line ending, or an empty string if there is none."""
    return regexp_extract(
        strip_byte_order_mark(text),
        r"\A(?:[ \t\r]*+(?:\n|\z))*+([^\n]*?)(?:\r?\n|\z)",
        1,
    )


def split_records(text: Column) -> Column:
    """Split text into records in file order, skipping blank lines. Line breaks inside quotes are preserved."""
    records = regexp_extract_all(text, lit(_RECORD_PATTERN), 1)
    return F.filter(records, lambda record: ~is_blank(record))


def split_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(";")), lit(f"({_FIELD_PATTERN});"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ";"))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    content = regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def field_value(field: Column) -> Column:
    """Return a field's unquoted, untrimmed value, or null if it is one of ``NULL_MARKERS``."""
    markers = [*NULL_MARKERS, *(f'"{marker}"' for marker in NULL_MARKERS)]
    return when(~field.isin(markers), unquote(field))


def has_unclosed_quote(record: Column) -> Column:
    """Check whether a record has an unterminated quoted field, which consumes the rest of the file."""
    return ~record.rlike(rf"\A{_CLOSED_FIELDS_PATTERN}\z")
