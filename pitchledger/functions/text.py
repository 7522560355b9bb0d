"""Expressions for trimming, normalizing and slugifying text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    rlike,
    substring,
    translate,
    trim,
    when,
)

# Characters with the Unicode White_Space property, including non-breaking spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Escaping can triple a partition value's length, and file systems limit names to 255 bytes.
MAX_PARTITION_VALUE_LENGTH = 80
# Matches control characters and the directory name Spark reserves for null partition values.
INVALID_PARTITION_VALUE = r"\p{Cc}|^__HIVE_DEFAULT_PARTITION__$"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def cell_text(cell: Column | str) -> Column:
    """Return the trimmed cell text, or null if it is blank."""
    return null_if_empty(trim_whitespace(cell))


def team_slug(name: Column | str) -> Column:
    """Build a filename-safe slug of letters, digits, '-' and '_'; inner spaces become '_'."""
    return translate(trim(regexp_replace(name, r"[^\p{L}\p{N} _-]", "")), " ", "_")


def team_name_from_folder(folder: Column | str) -> Column:
    """Convert a folder name to a team name by replacing underscores with spaces."""
    return translate(folder, "_", " ")


def folder_label(label: Column | str) -> Column:
    """Return the label if it is a valid partition value, otherwise a short slug plus its hash."""
    hashed_label = concat(substring(team_slug(label), 1, 16), lit("~"), md5(label))
    has_valid_length = octet_length(label).between(1, MAX_PARTITION_VALUE_LENGTH)
    is_valid = has_valid_length & ~rlike(label, lit(INVALID_PARTITION_VALUE))
    return coalesce(when(~is_valid, hashed_label), label)


def without_country_code(opponent: Column | str) -> Column:
    """Strip the country code prefix that international cups add to an opponent's name."""
    return regexp_replace(opponent, r"^[a-z]{2,3} ", "")


def absolute_url(href: Column, origin: str) -> Column:
    """Prepend ``origin`` to root-relative URLs, leaving other URLs unchanged."""
    return when(href.startswith("/"), concat(lit(origin), href)).otherwise(href)


def folded(name: Column | str) -> Column:
    """Lowercase the name and strip accents for case- and accent-insensitive matching."""

    @arrow_udf("string")
    def normalize_nfd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, form="NFD")

    return lower(regexp_replace(normalize_nfd(name), r"\p{M}", ""))
