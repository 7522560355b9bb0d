"""Expressions for column names stored as data.

Scraped tables have varying schemas, so each record stores its header as an array alongside its
cells. A single query plan can then handle any number of schemas without knowing them in advance.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    concat_ws,
    create_map,
    format_string,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    transform,
    translate,
    when,
    zip_with,
)

from pitchledger.functions.text import trim_whitespace
from pitchledger.kinds import FIXTURES, PLAYER_STATS

# Map header aliases to canonical column names.
FIXTURE_ALIASES = {"squad": "team", "team_name": "team", "possession": "poss"}
PLAYER_ALIASES = {
    "squad": "team",
    "team_name": "team",
    "name": "player",
    "player_name": "player",
    "g-pk": "g_minus_pk",
}
# Column name prefixes left by flattening the top header row of a player table.
PLAYER_GROUP_PREFIX = r"^(?:unnamed:_[0-9]+_level_0_|playing_time_|performance_)"


def normalize_header(header: Column) -> Column:
    """Trim and lowercase the header, replacing spaces with '_' and '+' with '_plus_'."""
    return replace(
        translate(lower(trim_whitespace(header)), " ", "_"), lit("+"), lit("_plus_")
    )


def _apply_aliases(name: Column, aliases: Mapping[str, str]) -> Column:
    lookup = create_map(*(lit(text) for pair in aliases.items() for text in pair))
    return coalesce(lookup[name], name)


def canonical_name(header: Column, kind: Column) -> Column:
    """Return the canonical column name for a header in the given kind of file."""
    name = normalize_header(header)
    unprefixed_name = regexp_replace(name, PLAYER_GROUP_PREFIX, "")
    return (
        when(kind == FIXTURES, _apply_aliases(name, FIXTURE_ALIASES))
        .when(kind == PLAYER_STATS, _apply_aliases(unprefixed_name, PLAYER_ALIASES))
        .otherwise(name)
    )


def flatten_headers(header_rows: Column) -> Column:
    """Flatten equal-width header rows into one name per column, joining levels top to bottom."""

    def build_placeholder(col_index: Column, level: Column) -> Column:
        return when(
            size(header_rows) == 1, format_string("Unnamed: %d", col_index)
        ).otherwise(format_string("Unnamed: %d_level_%d", col_index, level))

    def build_name(_: Column, col_index: Column) -> Column:
        levels = transform(
            header_rows,
            lambda row, level: coalesce(
                row[col_index], build_placeholder(col_index, level)
            ),
        )
        return array_join(levels, " ")

    return coalesce(transform(get(header_rows, 0), build_name), array())


def unique_names(names: Column) -> Column:
    """Disambiguate duplicate column names by appending '.1', '.2' and so on."""

    def add_suffix(name: Column, index: Column) -> Column:
        prior_count = size(
            F.filter(F.slice(names, 1, index), lambda prior: prior == name)
        )
        return when(prior_count == 0, name).otherwise(concat_ws(".", name, prior_count))

    return transform(names, add_suffix)


def find_column_index(names: Column | str, name: Column | str) -> Column:
    """Return the first zero-based index of ``name``, or -1 if absent so ``get`` returns null."""
    return (array_position(names, name) - 1).cast("int")


def coalesce_duplicate_columns(names: Column, cells: Column) -> Column:
    """Replace each cell with the first non-null value among columns of the same name."""
    non_null_names = zip_with(
        names, cells, lambda name, cell: when(cell.isNotNull(), name)
    )

    def coalesce_cells(lookup_names: Column) -> Column:
        return transform(
            names, lambda name: get(cells, find_column_index(lookup_names, name))
        )

    return transform(array(non_null_names), coalesce_cells)[0]
