"""File ingestion: listing delivered files, parsing their records and mapping columns by name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    exists,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_arrays,
    posexplode_outer,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from pitchledger.functions.csv_text import (
    has_unclosed_quote,
    split_fields,
    split_records,
)
from pitchledger.functions.headers import (
    canonical_name,
    find_column_index,
    coalesce_duplicate_columns,
)
from pitchledger.kinds import ALL_TEAMS, FIXTURES, GENERIC, PLAYER_STATS
from pitchledger.operators.projection import with_pushdown_barrier
from pitchledger.sources.schemas import FIXTURE_COLUMN_HEADERS, PLAYER_COLUMN_HEADERS

TIER_FOLDERS = ("BRONZE", "SILVER", "GOLD")
FILE_LINEAGE = ("file_id", "league", "season", "folder", "file_name", "scraped_at")
CELLS_BY_KIND = {FIXTURES: FIXTURE_COLUMN_HEADERS, PLAYER_STATS: PLAYER_COLUMN_HEADERS}


def list_files(deliveries: DataFrame) -> DataFrame:
    """List the CSV files outside the tier folders, adding ``kind`` and the ``combined`` flag."""
    name = lower("file_name")
    kind = (
        when(name.contains(FIXTURES), FIXTURES)
        .when(name.contains(PLAYER_STATS), PLAYER_STATS)
        .otherwise(GENERIC)
    )
    outside_tiers = isnull("folder") | ~col("folder").isin(*TIER_FOLDERS)
    is_combined = lower("folder").eqNullSafe(ALL_TEAMS) | name.startswith(ALL_TEAMS)
    return deliveries.where(
        col("file_name").endswith(".csv") & outside_tiers
    ).withColumns({"kind": kind, "combined": is_combined})


def parse_csv(files: DataFrame) -> DataFrame:
    """Parse each ``csv_text`` into ``column_names`` and ``records``, without a shuffle.

    Each record has a ``line_no`` and ``cells``, with one cell per header field and null for empty
    values. Both columns are null for an unreadable file, and ``reason`` holds the parse error.
    """
    tokenized = files.withColumn("_lines", split_records("csv_text")).withColumn(
        "_fields", transform("_lines", split_fields)
    )
    header = get("_fields", 0)
    reason = (
        when(isnull("_lines"), "no_text")
        .when(size("_lines") == 0, "no_header")
        .when(has_unclosed_quote(try_element_at("_lines", lit(-1))), "open_quote")
        .when(
            exists("_fields", lambda line: size(line) > size(header)), "too_many_fields"
        )
    )

    def build_record(fields: Column, index: Column) -> Column:
        cells = zip_with(fields, header, lambda field, _: when(field != "", field))
        return struct((index + 1).alias("line_no"), cells.alias("cells"))

    records = transform(F.slice("_fields", 2, size("_fields")), build_record)
    is_readable = isnull("reason")
    return (
        with_pushdown_barrier(tokenized.withColumn("reason", reason), "reason")
        .withColumn("column_names", when(is_readable, header))
        .withColumn("records", when(is_readable, records))
        .drop("_lines", "_fields")
    )


def build_bronze_files(deliveries: DataFrame) -> DataFrame:
    """Build the BRONZE table: each listed file with its lineage, header and raw records.

    Keeping one row per file means the header is stored and parsed once rather than per record.
    A readable file missing a key column for its kind gets the ``reason`` 'missing_key_column'.
    ``csv_text`` is retained only for files with a ``reason``.
    """
    kind = col("kind")
    parsed = parse_csv(list_files(deliveries)).withColumn(
        "canonical_names",
        transform("column_names", lambda name: canonical_name(name, kind)),
    )

    def is_missing(name: str) -> Column:
        return ~array_contains("canonical_names", name)

    is_key_missing = ((kind == PLAYER_STATS) & is_missing("player")) | (
        (kind == FIXTURES) & (is_missing("date") | is_missing("opponent"))
    )
    reason = coalesce("reason", when(is_key_missing, "missing_key_column"))
    return with_pushdown_barrier(
        parsed.withColumn("reason", reason), "reason"
    ).withColumn("csv_text", when(isnotnull("reason"), col("csv_text")))


def record_count() -> Column:
    """Count a parsed file's records without reading their cells. Null if the file is unreadable."""
    return array_size("records.line_no").cast("long")


def explode_records(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return one row per data record, with the given ``columns``, ``line_no`` and ``cells``."""
    # With a non-outer generator, Catalyst would infer a filter that parses every file again.
    return parsed.select(*columns, inline_outer("records")).where(isnotnull("line_no"))


def build_header_map(bronze: DataFrame) -> DataFrame:
    """Return one row per header field, with its canonical name and a flag for duplicate names."""
    fields = bronze.select(
        "file_id",
        "kind",
        "canonical_names",
        posexplode_outer("column_names").alias("_index", "source_name"),
    ).where(isnotnull("_index"))
    name = get("canonical_names", "_index")
    matching_names = F.filter("canonical_names", lambda other: other == name)
    return fields.select(
        "file_id",
        (col("_index") + 1).alias("column_no"),
        "kind",
        "source_name",
        name.alias("canonical_name"),
        (size(matching_names) > 1).alias("shared"),
    )


def merge_namesakes(bronze: DataFrame) -> DataFrame:
    """Coalesce columns sharing a canonical name, setting each to the leftmost non-empty value."""
    names = col("canonical_names")
    coalesced = transform(
        "records",
        lambda record: record.withField(
            "cells", coalesce_duplicate_columns(names, record.cells)
        ),
    )
    all_unique = names == array_distinct(names)
    return bronze.withColumn(
        "records", when(all_unique, col("records")).otherwise(coalesced)
    )


def raw_rows(bronze: DataFrame, kind: str) -> DataFrame:
    """Return the records of one kind in the ``raw_fixtures`` or ``raw_player_stats`` schema.

    Cells are mapped by canonical name. Missing columns are null, and duplicate columns resolve to
    the leftmost non-empty value. The ``further`` map holds the file's extra columns.
    """
    headers = CELLS_BY_KIND[kind]
    known_names = lit(list(headers.values()))

    def find_positions(names: Column | str) -> Column:
        return transform(names, lambda name: find_column_index("canonical_names", name))

    files = (
        merge_namesakes(bronze.where(col("kind") == kind))
        .withColumn("further_names", array_except("canonical_names", known_names))
        .withColumns(
            {
                "positions": find_positions(known_names),
                "further": find_positions("further_names"),
            }
        )
    )
    metadata_columns = (*FILE_LINEAGE, "combined", "reason")
    cells = [
        get("cells", get("positions", i)).alias(name) for i, name in enumerate(headers)
    ]
    extra_cells = map_from_arrays(
        "further_names", transform("further", lambda i: get("cells", i))
    )
    records = explode_records(
        files, *metadata_columns, "positions", "further_names", "further"
    )
    return records.select(
        *metadata_columns, "line_no", *cells, extra_cells.alias("further")
    )
