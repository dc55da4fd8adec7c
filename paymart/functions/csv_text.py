"""CSV text as Spark column expressions.

Landed files are held whole in a binary column, one row per file, so they
are split and parsed with built-in regular-expression and higher-order
functions instead of a file reader. Quoted fields may hold commas, doubled
quotes and line breaks; records end with LF or CRLF; blank lines are no
records. Java regular expressions with possessive quantifiers keep the
matching linear and the stack shallow for long quoted fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"

# Tokens a CSV reader treats as a missing value (pandas' defaults), compared
# with the whole unquoted field.
MISSING_VALUE_TOKENS = (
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

# A quote opens a quoted part only where a field begins; it may span lines.
_QUOTED = r'"(?:[^"]++|"")*+"'
# A carriage return ends a record only before a line feed or at the text's end.
_LINE_END = r"\r?(?:\n|\z)"
_PLAIN = rf"(?:[^,\r\n]++|(?!{_LINE_END})\r)*+"
_FIELD = rf"(?:{_QUOTED}{_PLAIN}|{_PLAIN})"
# One record: fields and their commas up to a line end; blank lines are none.
RECORD_PATTERN = rf"(?!{_LINE_END}){_FIELD}(?:,{_FIELD})*+"
# A line, begun outside quotes, that ends inside them.
OPEN_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+),)*+"(?:[^"]++|"")*+\z'
# One field of a record that has a comma put before it.
FIELD_PATTERN = rf",({_QUOTED}[^,]*+|[^,]*+)"
BYTE_ORDER_MARK = "\ufeff"
# White space stripped from both ends of a header name.
EDGE_SPACE_PATTERN = r"^[\s\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{1c}-\x{1f}\x{85}\p{Z}]+$"
INTEGER_PATTERN = r"^[+-]?\d+$"
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def is_utf8(content: Column) -> Column:
    """True when the whole binary content is valid UTF-8 (ASCII included)."""
    return F.is_valid_utf8(content)


def chosen_encoding(content: Column) -> Column:
    """'UTF-8' for valid UTF-8 content, else 'ISO-8859-1', for the whole file."""
    return F.when(is_utf8(content), F.lit(UTF8)).otherwise(F.lit(LATIN1))


def decode_content(content: Column) -> Column:
    """File text decoded as UTF-8 when valid, else as Latin-1 (never per line)."""
    return F.when(is_utf8(content), F.decode(content, UTF8)).otherwise(F.decode(content, LATIN1))


def split_records(text: Column) -> Column:
    """Array of the CSV records of a file's text, header first, without a byte-order mark."""
    unmarked = F.when(text.startswith(BYTE_ORDER_MARK), F.substring(text, 2, 2**31 - 1)).otherwise(text)
    return F.regexp_extract_all(unmarked, F.lit(RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Array of a record's fields with CSV quoting removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) > 1),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def normalize_header(name: Column) -> Column:
    """Trim white space at both ends, lower-case, then map each space and hyphen to '_'."""
    trimmed = F.regexp_replace(name, EDGE_SPACE_PATTERN, "")
    return F.translate(F.lower(trimmed), " -", "__")


def unique_names(names: Column, reserved: tuple[str, ...] = ()) -> Column:
    """Column names with none blank, reserved or repeated, so that every field keeps a column.

    A blank name becomes ``column_N`` and a reserved or repeated one ``NAME_column_N``,
    where N is the field's position; underscores follow where a given name is the same."""

    def unlike(name: Column) -> Column:
        tries = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.concat(name, F.repeat(F.lit("_"), n)))
        return F.filter(tries, lambda t: ~F.array_contains(names, t))[0]

    return F.transform(
        names,
        lambda name, i: F.when(name == "", unlike(F.concat(F.lit("column_"), i + 1)))
        .when(name.isin(*reserved) | (F.array_position(names, name) <= i), unlike(F.concat(name, F.lit("_column_"), i + 1)))
        .otherwise(name),
    )


def null_if_missing(field: Column) -> Column:
    """NULL when the field is one of the missing-value tokens."""
    return F.when(~field.isin(*MISSING_VALUE_TOKENS), field)


def field_by_name(fields: Column, names: Column, name: str) -> Column:
    """The field under a normalized header name, NULL when absent or missing."""
    pos = F.array_position(names, F.lit(name))
    return null_if_missing(F.when(pos > 0, F.try_element_at(fields, pos.cast("int"))))


def parse_int(text: Column) -> Column:
    """Integer text as an int; anything else (or overflow) is NULL."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Decimal number text as a double; anything else is NULL."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
