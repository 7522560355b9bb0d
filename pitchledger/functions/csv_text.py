"""Parse and serialize CSV text stored in a string column.

Spark's CSV reader requires one schema for all files and exposes neither which file is malformed
nor the original line order. These expressions parse CSV with any schema inside the JVM. The
regexes use possessive quantifiers to avoid backtracking and stack growth on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
# An unclosed quote consumes the rest of the text.
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED}'
_LINE_WITHOUT_QUOTES = r'[^"\r\n]++(?=\r?\n|\z)'
_RECORD = rf"{_LINE_WITHOUT_QUOTES}|(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_UNTERMINATED_RECORD = rf'\A(?:{_FIELD},)*+"{_INSIDE_QUOTES}\z'
_NEEDS_QUOTES = r'[",\r\n]'


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, dropping the byte order mark, line endings and empty lines."""
    return regexp_extract_all(regexp_replace(text, r"\A\ufeff", ""), lit(_RECORD), 0)


def has_unclosed_quote(record: Column) -> Column:
    """Return whether the record ends inside a quoted field."""
    return record.rlike(_UNTERMINATED_RECORD)


def _unquoted(field: Column) -> Column:
    content = regexp_replace(field, rf'\A"({_INSIDE_QUOTES})"', "$1")
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, unquoting them but leaving them otherwise unchanged."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.contains('"'), transform(fields, _unquoted)).otherwise(
        split(record, ",")
    )


def join_fields(cells: Column) -> Column:
    """Serialize cells as a CSV record. Nulls become empty fields; empty strings are quoted."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike(_NEEDS_QUOTES) | (cell == ""), quoted).otherwise(cell)

    needs_quoting = concat_ws("", cells).rlike(_NEEDS_QUOTES) | array_contains(
        cells, ""
    )
    return array_join(
        when(needs_quoting, transform(cells, quote_if_needed)).otherwise(cells), ",", ""
    )
