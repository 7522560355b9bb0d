"""SILVER and GOLD: typed rows, deduplicated within each file and then across files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    bit_count,
    bit_or,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    lower,
    posexplode,
    struct,
    transform,
    when,
)

from pitchledger.functions.bit_sets import bit_mask, word_index
from pitchledger.functions.cells import as_goals, as_kickoff, as_number, null_to_zero
from pitchledger.functions.scoring import sum_measures
from pitchledger.functions.text import cell_text, team_slug
from pitchledger.kinds import ALL_TEAMS, FIXTURES, GENERIC, PLAYER_STATS
from pitchledger.operators.ranking import max_per_key_with_ties, first_per_key
from pitchledger.operators.skew import salted_join
from pitchledger.plans.files import explode_records
from pitchledger.plans.scraped import (
    LINE_KEY,
    PLAYER_KEY,
    SOURCE_ORDER,
    SQUAD_KEY,
    VIEW_KEY,
    deduplicate_lines,
    type_fixture_key,
    type_player_key,
)
from pitchledger.sources.schemas import (
    FIXTURE_COLUMN_HEADERS,
    FIXTURE_NUMERIC_COLUMNS,
    GOAL_COLUMNS,
    PLAYER_NUMERIC_COLUMNS,
)

PLAYER_TEXT_COLUMNS = ("player", "nationality", "pos")
TEAM_OUTPUT_KEY = ("league", "season", "slug")


@dataclass(frozen=True)
class Cleaner:
    """Type casting rules and deduplication keys for one kind of record.

    Key columns are cast before deduplication. Other columns are cast only on the remaining rows.
    """

    kind: str
    columns: tuple[str, ...]
    silver_key: tuple[str, ...]
    gold_key: tuple[str, ...]
    type_key: Callable[[DataFrame], DataFrame]
    typed_values: Callable[[], dict[str, Column]]

    def typed(self, raw: DataFrame) -> DataFrame:
        """Cast the key and value columns without deduplicating."""
        return self.type_key(raw).withColumns(self.typed_values())

    def silver(
        self,
        raw: DataFrame,
        skip_dedup: Column | None = None,
        file_key: Sequence[str] = ("file_id",),
    ) -> DataFrame:
        """Keep the first line per key in each file, plus all lines matching ``skip_dedup``."""
        exemption_key = (
            lit(0) if skip_dedup is None else when(skip_dedup, struct(*LINE_KEY))
        )
        keyed = self.type_key(raw).withColumn("_own_line", exemption_key)
        deduplicated = first_per_key(
            keyed, [*file_key, *self.silver_key, "_own_line"], LINE_KEY
        )
        return deduplicated.drop("_own_line").withColumns(self.typed_values())

    def gold(self, raw: DataFrame) -> DataFrame:
        """Keep the first scraped row per key across all per-team files."""
        keyed = self.type_key(exclude_combined_folder(raw))
        return self.combine(keyed).withColumns(self.typed_values())

    def combine(
        self, typed: DataFrame, order_by: Sequence[str] = SOURCE_ORDER
    ) -> DataFrame:
        """Deduplicate already typed rows on the GOLD key."""
        return first_per_key(typed, self.gold_key, order_by)


def build_fixture_cleaner(literal: bool = False) -> Cleaner:
    """The rules for fixtures. With ``literal``, '21:00 (20:00)' is null and '1 (4)' is 0."""
    return Cleaner(
        kind=FIXTURES,
        columns=(
            *LINE_KEY,
            *SQUAD_KEY,
            *(name for name in FIXTURE_COLUMN_HEADERS if name != "team_name"),
        ),
        silver_key=VIEW_KEY,
        gold_key=VIEW_KEY,
        type_key=type_fixture_key,
        typed_values=lambda: {
            "kickoff": as_kickoff("kickoff", literal),
            **{name: null_to_zero(as_goals(name, literal)) for name in GOAL_COLUMNS},
            **{name: null_to_zero(as_number(name)) for name in FIXTURE_NUMERIC_COLUMNS},
        },
    )


def build_player_cleaner() -> Cleaner:
    """Build the player stats cleaner."""
    return Cleaner(
        kind=PLAYER_STATS,
        columns=(*LINE_KEY, *SQUAD_KEY, *PLAYER_TEXT_COLUMNS, *PLAYER_NUMERIC_COLUMNS),
        silver_key=("player", "team"),
        gold_key=PLAYER_KEY,
        type_key=type_player_key,
        typed_values=lambda: {
            "nationality": cell_text("nationality"),
            "pos": cell_text("pos"),
            **{name: null_to_zero(as_number(name)) for name in PLAYER_NUMERIC_COLUMNS},
        },
    )


def exclude_combined_folder(raw: DataFrame) -> DataFrame:
    """Filter out the all-teams folder, which only duplicates the per-team folders."""
    return raw.where(~lower("folder").eqNullSafe(ALL_TEAMS))


def clean_generic(bronze: DataFrame) -> DataFrame:
    """Clean generic BRONZE records into ``text_values`` and ``number_values``.

    A column is numeric if all its non-null values in the file parse as numbers. Deduplication runs
    before null numbers are filled with 0, so records that differ only by null versus 0 both remain.
    """
    records = explode_records(
        bronze.where(col("kind") == GENERIC), "file_id", "column_names"
    )
    cells = records.select("file_id", posexplode("cells").alias("position", "cell"))
    text_columns = (
        cells.where(isnotnull("cell") & as_number("cell").isNull())
        .groupBy("file_id")
        .agg(collect_set("position").alias("text_positions"))
    )

    def is_text(position: Column) -> Column:
        return array_contains("text_positions", position).eqNullSafe(True)

    typed = salted_join(records, text_columns, ["file_id"], ["line_no"], "left").select(
        *LINE_KEY,
        "column_names",
        "text_positions",
        transform("cells", lambda cell, i: when(is_text(i), cell)).alias("text_values"),
        transform("cells", lambda cell, i: when(~is_text(i), as_number(cell))).alias(
            "number_values"
        ),
    )
    deduplicated = first_per_key(
        typed, ["file_id", "text_values", "number_values"], ["line_no"]
    )
    return deduplicated.withColumn(
        "number_values",
        transform(
            "number_values", lambda number, i: when(~is_text(i), null_to_zero(number))
        ),
    ).drop("text_positions")


def explode_generic_cells(cleaned: DataFrame) -> DataFrame:
    """Explode cleaned generic records into one row per cell."""
    cells = cleaned.select(
        *LINE_KEY,
        posexplode(arrays_zip("column_names", "text_values", "number_values")).alias(
            "at", "c"
        ),
    )
    return cells.select(
        *LINE_KEY,
        (col("at") + 1).alias("column_no"),
        col("c.column_names").alias("column_name"),
        col("c.text_values").alias("text_value"),
        col("c.number_values").alias("number_value"),
    )


def count_duplicates(raw: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Count each file's landed rows, distinct lines, and lines kept and removed in SILVER."""
    landed_counts = raw.groupBy("file_id", word_index("line_no")).agg(
        count("*").alias("rows_landed"),
        bit_count(bit_or(bit_mask("line_no"))).alias("lines"),
    )
    distinct_keys = (
        cleaner.type_key(raw).select("file_id", *cleaner.silver_key).distinct()
    )
    silver_counts = distinct_keys.select("file_id", lit(1).alias("rows_kept"))
    return (
        landed_counts.unionByName(silver_counts, allowMissingColumns=True)
        .groupBy(lit(cleaner.kind).alias("kind"), "file_id")
        .agg(*sum_measures("rows_landed", "lines", "rows_kept"))
        .withColumn("rows_removed", col("lines") - col("rows_kept"))
    )


def get_latest_team_scrapes(raw: DataFrame) -> DataFrame:
    """Return the lines of the latest file for each league, season and team ``slug``."""
    with_slug = raw.withColumn("slug", team_slug("team_name")).where(col("slug") != "")
    return deduplicate_lines(
        max_per_key_with_ties(with_slug, TEAM_OUTPUT_KEY, ["scraped_at", "file_id"])
    )
