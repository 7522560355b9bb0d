"""Cleaning that preserves all columns, including unknown ones, and infers each file's date format.

Each record stores its numeric values in the ``measures`` map and the rest in the ``texts`` map,
both sorted by canonical name. One table can therefore hold any source schema, and columns missing
from a file are simply absent from the maps.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_union,
    col,
    collect_set,
    create_map,
    explode,
    get,
    isnull,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    sort_array,
    struct,
    transform,
    when,
)

from pitchledger.functions.cells import as_goals, as_kickoff, as_number, null_to_zero
from pitchledger.functions.date_formats import parse_date_with_format, infer_date_format
from pitchledger.functions.headers import find_column_index
from pitchledger.functions.text import cell_text
from pitchledger.kinds import FIXTURES, GENERIC, PLAYER_STATS
from pitchledger.operators.ranking import first_per_key
from pitchledger.plans.files import explode_records, merge_namesakes
from pitchledger.plans.scraped import LINE_KEY, scraped_team
from pitchledger.sources.schemas import (
    FIXTURE_NUMERIC_COLUMNS,
    GOAL_COLUMNS,
    OPTIONAL_PLAYER_NUMERIC_COLUMNS,
    PLAYER_COLUMN_HEADERS,
    PLAYER_NUMERIC_COLUMNS,
)

# ``source`` is the name of the table that a file was ingested from.
SOURCE_LINE = ("source", *LINE_KEY)
LINEAGE = (*SOURCE_LINE, "league", "season")
MEASURES = {
    FIXTURES: (*GOAL_COLUMNS, *FIXTURE_NUMERIC_COLUMNS),
    PLAYER_STATS: (
        *(PLAYER_COLUMN_HEADERS[name] for name in PLAYER_NUMERIC_COLUMNS),
        *OPTIONAL_PLAYER_NUMERIC_COLUMNS,
    ),
}
KEY_TEXT_COLUMNS = {
    FIXTURES: ("date", "team", "opponent"),
    PLAYER_STATS: ("player", "team"),
}
TRIMMED_PLAYER_COLUMNS = ("player", "nation", "pos")


def _is_fixture() -> Column:
    return col("kind") == FIXTURES


def _names_for_kind(names_by_kind: dict[str, tuple[str, ...]]) -> Column:
    return when(_is_fixture(), lit(list(names_by_kind[FIXTURES]))).otherwise(
        lit(list(names_by_kind[PLAYER_STATS]))
    )


def _with_date_format(bronze: DataFrame) -> DataFrame:
    """Add each file's ``date_format``, inferred within the file's row to avoid a shuffle."""
    date_index = find_column_index("canonical_names", "date")
    date_texts = transform(
        "records", lambda record: cell_text(get(record.cells, col("date_place")))
    )
    return (
        merge_namesakes(bronze)
        .withColumn("date_place", date_index)
        .withColumn("date_texts", when(_is_fixture(), date_texts))
        .withColumn("date_format", infer_date_format("date_texts"))
    )


def _explode_dated_records(files: DataFrame, *extra_columns: str) -> DataFrame:
    return (
        explode_records(
            files, "source", "file_id", *extra_columns, "date_place", "date_format"
        )
        .withColumn("date_text", cell_text(get("cells", "date_place")))
        .withColumn(
            "match_date", parse_date_with_format(col("date_text"), col("date_format"))
        )
    )


def parse_fixture_dates(bronze: DataFrame) -> DataFrame:
    """Return each fixture's ``date_text``, its file's ``date_format`` and the parsed date."""
    records = _explode_dated_records(_with_date_format(bronze.where(_is_fixture())))
    return records.select(*SOURCE_LINE, "date_text", "date_format", "match_date")


def _layout_columns() -> dict[str, Column]:
    """List a file's measure and text columns, each with its ``name`` and cell index (``place``)."""
    names = sort_array(array_union("canonical_names", lit(["team"])))

    def with_indexes(column_names: Column) -> Column:
        return transform(
            column_names,
            lambda name: struct(
                name.alias("name"),
                find_column_index("canonical_names", name).alias("place"),
            ),
        )

    return {
        "measures": with_indexes(array_intersect(names, _names_for_kind(MEASURES))),
        "texts": with_indexes(array_except(names, _names_for_kind(MEASURES))),
    }


def _parse_measure(column: Column) -> Column:
    cell = get("cells", column.place)
    is_score = column["name"].isin(*GOAL_COLUMNS)
    return null_to_zero(when(is_score, as_goals(cell)).otherwise(as_number(cell)))


def _parse_text(column: Column) -> Column:
    name = column["name"]
    cell = get("cells", column.place)
    return (
        when(name == "team", scraped_team(cell))
        .when(_is_fixture() & (name == "date"), col("match_date").cast("string"))
        .when(_is_fixture() & (name == "time"), as_kickoff(cell))
        .when(~_is_fixture() & name.isin(*TRIMMED_PLAYER_COLUMNS), cell_text(cell))
        .otherwise(cell)
    )


def _build_typed_map(
    layout_col: str, parse_value: Callable[[Column], Column]
) -> Column:
    return map_from_arrays(
        f"{layout_col}.name", transform(layout_col, parse_value)
    ).alias(layout_col)


def _with_key(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "key",
        transform(_names_for_kind(KEY_TEXT_COLUMNS), lambda name: col("texts")[name]),
    )


def silver(bronze: DataFrame) -> DataFrame:
    """Return typed fixture and player records, deduplicated within each ``accepted`` file."""
    metadata_columns = (
        "kind",
        "league",
        "season",
        "scraped_at",
        "combined",
        "accepted",
    )
    files = _with_date_format(bronze.where(col("kind") != GENERIC)).withColumns(
        {"accepted": isnull("reason"), **_layout_columns()}
    )
    typed = _explode_dated_records(
        files, *metadata_columns, "folder", "measures", "texts"
    ).select(
        *SOURCE_LINE,
        *metadata_columns,
        _build_typed_map("measures", _parse_measure),
        _build_typed_map("texts", _parse_text),
    )
    keyed = _with_key(typed).withColumn(
        "own_line", when(~col("accepted"), col("line_no"))
    )
    deduplicated = first_per_key(
        keyed, ["source", "file_id", "key", "own_line"], ["line_no"]
    )
    return deduplicated.select(*typed.columns)


class RecordColumns(NamedTuple):
    """The sorted union of column names across all records of one kind."""

    measures: list[str]
    texts: list[str]


def filter_gold_candidates(records: DataFrame, kind: str) -> DataFrame:
    """Return the silver records of one kind that come from accepted, single-team files."""
    return records.where((col("kind") == kind) & col("accepted") & ~col("combined"))


def infer_record_columns(records: DataFrame) -> RecordColumns:
    """Infer the merged schema of the records from their map keys."""
    name_sets = (
        collect_set(when(col("map") == name, col("name")))
        for name in RecordColumns._fields
    )
    keys = records.select(
        *(map_keys(name).alias(name) for name in RecordColumns._fields)
    ).distinct()
    names = keys.unpivot([], RecordColumns._fields, "map", "names").withColumn(
        "name", explode("names")
    )
    return RecordColumns(*map(sorted, names.agg(*name_sets).first()))


def gold(candidates: DataFrame, kind: str, columns: RecordColumns) -> DataFrame:
    """Return the first scraped record per key, as ``LINEAGE`` plus one column per map key.

    Measures missing from a record's file default to 0. A name that collides with a lineage column
    gets the suffix ' (file)', which no canonical name has.
    """
    key = ["key"] if kind == FIXTURES else ["league", "season", "key"]
    deduplicated = first_per_key(
        _with_key(candidates), key, ["scraped_at", *SOURCE_LINE]
    )
    headers = (
        f"{name} (file)" if name in LINEAGE else name
        for name in columns.texts + columns.measures
    )
    return deduplicated.select(
        *LINEAGE,
        *(col("texts")[lit(name)] for name in columns.texts),
        *(null_to_zero(col("measures")[lit(name)]) for name in columns.measures),
    ).toDF(*LINEAGE, *headers)


def gold_table_to_records(
    table: DataFrame, kind: str, columns: RecordColumns
) -> DataFrame:
    """Convert a ``gold`` table back to map-based records, each with all columns of its kind."""
    fields = [f"field_{i}" for i in range(len(table.columns) - len(LINEAGE))]
    texts = fields[: len(columns.texts)]
    measures = fields[len(columns.texts) :]

    def build_map(names: list[str], values: list[str], value_type: str) -> Column:
        pairs = (
            expr
            for name, value in zip(names, values)
            for expr in (lit(name), col(value))
        )
        return create_map(*pairs).cast(f"map<string, {value_type}>")

    return table.toDF(*LINEAGE, *fields).select(
        *SOURCE_LINE,
        lit(kind).alias("kind"),
        "league",
        "season",
        build_map(columns.measures, measures, "double").alias("measures"),
        build_map(columns.texts, texts, "string").alias("texts"),
    )


def maps_to_arrays(records: DataFrame) -> DataFrame:
    """Split the ``measures`` and ``texts`` maps into parallel arrays of names and values."""
    return records.select(
        *records.drop("measures", "texts").columns,
        map_keys("measures").alias("measure_names"),
        map_values("measures").alias("measures"),
        map_keys("texts").alias("text_names"),
        map_values("texts").alias("texts"),
    )
