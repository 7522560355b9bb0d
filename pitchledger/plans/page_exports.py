"""CSV exports of extracted tables: one per team and kind, plus combined files unioned by name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    get,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pitchledger.functions.headers import find_column_index, unique_names
from pitchledger.functions.text import folder_label, team_slug
from pitchledger.kinds import ALL_TEAMS, FIXTURES, PLAYER_STATS
from pitchledger.operators.projection import with_pushdown_barrier
from pitchledger.operators.skew import salted_join
from pitchledger.plans.pages import LINK_COLUMNS, LINK_KEY

FILE_KEY = ("league", "season", "file_name")
COMBINED_KEY = ("league", "season", "kind")
TAGS = ("team_name", "team_url")
ROWS_PER_PART = 200_000
# File systems limit names to 255 bytes, and slugs need no escaping.
LONGEST_FILE_NAME = 240


def _file_name(stem: Column, suffix: Column | str = ".csv") -> Column:
    return concat(stem, lit("_"), "kind", lit(suffix))


def stored_as() -> Column:
    """Return a file's partition directories: its key, with path-unsafe values replaced."""
    is_within_limit = octet_length("file_name") <= LONGEST_FILE_NAME
    safe_name = when(is_within_limit, col("file_name")).otherwise(
        _file_name(folder_label("file_name"))
    )
    folders = (folder_label(column).alias(column) for column in ("league", "season"))
    return struct(*folders, safe_name.alias("file_name"))


def build_file_index(tables: DataFrame, keep_superseded: bool) -> DataFrame:
    """Return the ``file_name`` and source fetch of each link's table.

    When file names collide, the last link on the newest competition page keeps the name. The others
    are dropped or, with ``keep_superseded``, get their page id and link number before the extension.
    """
    link_key = ("comp_page_id", "link_no")
    candidates = tables.withColumn("slug", team_slug("team_name"))
    latest_links = candidates.groupBy(*COMBINED_KEY, "slug").agg(
        F.max(struct(*link_key)).alias("link")
    )
    suffixes = latest_links.select("link.*", "kind", lit(".csv").alias("ending"))
    files = candidates.join(
        suffixes, [*link_key, "kind"], "left" if keep_superseded else "inner"
    )
    suffix = coalesce("ending", format_string(".%d-%d.csv", *link_key))
    return files.withColumn("file_name", _file_name(col("slug"), suffix)).select(
        *LINK_KEY, "kind", *FILE_KEY, "page_id", "fetched_at"
    )


def get_file_lineage(index: DataFrame) -> DataFrame:
    """Return each file's ``stored_as`` location, key and source fetch (null for combined files)."""
    combined = index.select(
        *COMBINED_KEY, _file_name(lit(ALL_TEAMS)).alias("file_name")
    )
    files = _filter_team_files(index).unionByName(
        combined.distinct(), allowMissingColumns=True
    )
    return files.select(
        stored_as().alias("stored_as"), *FILE_KEY, "page_id", "fetched_at"
    )


def _filter_team_files(files: DataFrame) -> DataFrame:
    """Exclude team files whose name collides with the combined file's."""
    return files.where(col("file_name") != _file_name(lit(ALL_TEAMS)))


def _append_tag_columns(tables: DataFrame) -> DataFrame:
    return tables.withColumns(
        {
            "column_names": unique_names(concat("column_names", lit(list(TAGS)))),
            "rows": transform("rows", lambda cells: concat(cells, array(*TAGS))),
        }
    )


def _build_combined_tables(tables: DataFrame, rows_per_part: int) -> DataFrame:
    """Align each table to the merged ``header`` for its kind, league and season."""
    columns = (
        tables.withColumn("rows", size("rows"))
        .select(
            *COMBINED_KEY, "rows", posexplode("column_names").alias("position", "name")
        )
        .groupBy(*COMBINED_KEY, "name")
        .agg(F.max("position").alias("position"), F.sum("rows").alias("rows"))
    )
    layouts = columns.groupBy(*COMBINED_KEY).agg(
        sort_array(collect_list(struct("position", "name")))["name"].alias("header"),
        ceil(F.max("rows") / rows_per_part).alias("parts"),
    )
    source_indexes = transform(
        "header", lambda name: find_column_index("column_names", name)
    )
    aligned_rows = transform(
        "rows", lambda cells: transform("sources", lambda i: get(cells, i))
    )
    joined = salted_join(tables, layouts, COMBINED_KEY, LINK_KEY).withColumn(
        "sources", source_indexes
    )
    return with_pushdown_barrier(joined, "sources").withColumns(
        {"rows": aligned_rows, "file_name": _file_name(lit(ALL_TEAMS))}
    )


def file_sections(
    tables: DataFrame, index: DataFrame, rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Build each indexed table's team-file and combined-file sections for ``write_csv_files``.

    The link's team name and URL are appended to each row as two extra columns.
    """
    file_names = index.select(
        *LINK_KEY, "kind", "file_name", col("file_name").alias("section")
    )
    tagged_tables = _append_tag_columns(tables.join(file_names, [*LINK_KEY, "kind"]))
    team_sections = _filter_team_files(tagged_tables).withColumns(
        {"header": col("column_names"), "parts": lit(1)}
    )
    sections = team_sections.unionByName(
        _build_combined_tables(tagged_tables, rows_per_part), allowMissingColumns=True
    )
    sections_with_paths = sections.withColumn("stored_as", stored_as())
    return sections_with_paths.select(
        "stored_as.*", "header", "parts", "section", "rows"
    )


def build_link_report(followed_links: DataFrame) -> DataFrame:
    """Return each link's slug, page status and row count per kind."""

    def count_rows(kind: str) -> Column:
        table = get(F.filter("chosen", lambda table: table.kind == kind), 0)
        return coalesce(array_size(table.rows), lit(0)).cast("long")

    return followed_links.select(
        *LINK_COLUMNS,
        team_slug("team_name").alias("slug"),
        "status",
        count_rows(PLAYER_STATS).alias("stats_rows"),
        count_rows(FIXTURES).alias("fixture_rows"),
    )
