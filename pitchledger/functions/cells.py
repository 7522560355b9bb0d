"""Type conversion for scraped cells. Ignores surrounding whitespace; bad values never raise."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lpad,
    regexp_extract,
    try_to_date,
)

from pitchledger.functions.text import null_if_empty, trim_whitespace

NUMBER = r"-?[0-9]{1,9}(?:\.[0-9]+)?"
SHOOT_OUT = r"(?: \([0-9]+\))?"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9]"


def _extract_value_text(cell: Column | str, pattern: str, suffix: str = "") -> Column:
    """Extract ``pattern`` if the whole cell matches it followed by ``suffix``; otherwise null."""
    return null_if_empty(regexp_extract(cell, rf"(?sU)^\s*({pattern}){suffix}\s*\z", 1))


def as_date(cell: Column | str, other_formats: Sequence[str] = ()) -> Column:
    """Parse a yyyy-MM-dd date, falling back to ``other_formats`` in order; null if invalid."""
    iso_date = _extract_value_text(cell, ISO_DATE).try_cast("date")
    return coalesce(
        iso_date, *(try_to_date(trim_whitespace(cell), fmt) for fmt in other_formats)
    )


def as_kickoff(cell: Column | str, literal: bool = False) -> Column:
    """The leading time of day as HH:mm:00, so '21:00 (20:00)' gives the local time.

    With ``literal``, a cell that holds anything after the time is null.
    """
    time = _extract_value_text(cell, TIME_OF_DAY, "" if literal else ".*")
    return concat(lpad(time, 5, "0"), lit(":00"))


def as_number(cell: Column | str) -> Column:
    """Parse a plain decimal number; return null for 'NaN', '1,204', '54%' and other text."""
    return _extract_value_text(cell, NUMBER).cast("double")


def as_goals(cell: Column | str, literal: bool = False) -> Column:
    """Parse goals excluding any shoot-out: '1 (4)' returns 1, or null with ``literal``."""
    return _extract_value_text(cell, NUMBER, "" if literal else SHOOT_OUT).cast(
        "double"
    )


def as_shoot_out_goals(cell: Column | str) -> Column:
    """Parse shoot-out goals, so '1 (4)' returns 4; null if there was no shoot-out."""
    goals_text = regexp_extract(cell, rf"(?U)^\s*{NUMBER} \(([0-9]{{1,9}})\)\s*\z", 1)
    return null_if_empty(goals_text).cast("int")


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def to_int_or_zero(number: Column | str) -> Column:
    """Truncate the number to an integer, replacing null with 0."""
    return null_to_zero(number).cast("int")
