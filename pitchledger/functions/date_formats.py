"""Parse common spreadsheet date formats and infer which one a file uses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    regexp_replace,
    size,
    struct,
    try_to_date,
    when,
)

_YEAR = r"(?<y>(?!0000)[0-9]{4})"
_MONTH = r"(?<m>0?[1-9]|1[0-2])"
_MONTH_NAME = r"(?<m>(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec))"
_DAY = r"(?<d>0?[1-9]|[12][0-9]|3[01])"
# Regex for each supported format, in order of preference.
DATE_FORMATS = {
    "Y-M-D": rf"{_YEAR}-{_MONTH}-{_DAY}",
    "Y/M/D": rf"{_YEAR}/{_MONTH}/{_DAY}",
    "M/D/Y": rf"{_MONTH}/{_DAY}/{_YEAR}",
    "D/M/Y": rf"{_DAY}/{_MONTH}/{_YEAR}",
    "M.D.Y": rf"{_MONTH}\.{_DAY}\.{_YEAR}",
    "D.M.Y": rf"{_DAY}\.{_MONTH}\.{_YEAR}",
    "D Mon Y": rf"{_DAY} {_MONTH_NAME} {_YEAR}",
    "Mon D, Y": rf"{_MONTH_NAME} {_DAY}, {_YEAR}",
}


def _read(text: Column, date_format: str) -> Column:
    pattern = rf"\A{DATE_FORMATS[date_format]}\z"
    ymd_text = regexp_replace(text, pattern, "${y}-${m}-${d}")
    if _MONTH_NAME in pattern:
        return when(text.rlike(pattern), try_to_date(ymd_text, "yyyy-MMM-d"))
    return when(text.rlike(pattern), ymd_text.try_cast("date"))


def parse_date_with_format(text: Column, date_format: Column) -> Column:
    """Parse the entire string as a date in the named format; return null if invalid."""
    return coalesce(
        *(when(date_format == name, _read(text, name)) for name in DATE_FORMATS)
    )


def infer_date_format(date_strings: Column | str) -> Column:
    """Return the format that parses the most values (the first on ties), or null if none parse."""

    def build_candidate(
        parsed_count: Column, preference: int, name: str | None
    ) -> Column:
        sort_keys = parsed_count.alias("read"), lit(-preference).alias("preference")
        return struct(*sort_keys, lit(name).cast("string").alias("name"))

    def count_parsed(name: str) -> Column:
        return size(F.filter(date_strings, lambda text: _read(text, name).isNotNull()))

    candidates = (
        build_candidate(count_parsed(name), i, name)
        for i, name in enumerate(DATE_FORMATS)
    )
    return greatest(build_candidate(lit(0), -1, None), *candidates)["name"]
