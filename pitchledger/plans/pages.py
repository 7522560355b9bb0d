"""Extract links and tables from stored pages, including team page fixtures and player stats.

Each page stays in one row until its tables are selected, so parsing and selection need no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    col,
    concat,
    exists,
    get,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    struct,
    transform,
    when,
)

from pitchledger.functions.headers import flatten_headers
from pitchledger.functions.markup import parse_closed_tables, parse_tables
from pitchledger.functions.text import absolute_url
from pitchledger.kinds import FIXTURES, PLAYER_STATS
from pitchledger.operators.projection import map_column

LINK_KEY = ("comp_page_id", "team_url")
LINK_COLUMNS = (*LINK_KEY, "league", "season", "team_name")
_GRID_SCHEMA = "header: array<array<string>>, rows: array<array<string>>"


@dataclass(frozen=True)
class TableRule:
    """Selects a page's first table with a header keyword and drops columns matching a regex."""

    kind: str
    keywords: tuple[str, ...]
    dropped_columns: str


# Header keywords and columns to drop for the two kinds of table on a team page.
TABLE_RULES = (
    TableRule(
        PLAYER_STATS,
        keywords=("nation", "pos", "age", "born", "gls", "ast"),
        dropped_columns=r"^(?:Expected|Progression|Per 90 Minutes|Matches\z)",
    ),
    TableRule(
        FIXTURES,
        keywords=("date", "opponent", "result", "gf", "ga", "venue"),
        dropped_columns=r"(?i)match\s*report|mr",
    ),
)


@dataclass(frozen=True)
class SiteConfig:
    """URL patterns and page layout of the scraped site."""

    origin: str = "https://stats.example"
    competition_marker: str = "/en/comps/"
    team_marker: str = "/en/squads/"
    fewest_team_links: int = 10
    table_rules: tuple[TableRule, ...] = TABLE_RULES


DEFAULT_SITE = SiteConfig()


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest ``fetched_at`` and its ``page_id`` per ``url``, without reading HTML."""
    latest_fetch = F.max(struct("fetched_at", "page_id")).alias("fetch")
    return pages.groupBy("url").agg(latest_fetch).select("url", "fetch.*")


def team_links(pages: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Extract team links from the latest fetch of each competition page.

    Uses the first table with at least ``site.fewest_team_links`` team links.
    """
    competitions = pages.where(col("url").contains(site.competition_marker))
    latest_pages = competitions.join(
        get_latest_fetches(competitions), "page_id", "left_semi"
    )
    tables = map_column(
        latest_pages.select(
            col("page_id").alias("comp_page_id"), "league", "season", "html"
        ),
        "html",
        lambda html: [table.links() for table in parse_closed_tables(html)],
        "tables",
        "array<array<struct<href: string, text: string>>>",
    )
    candidates = transform(
        "tables",
        lambda links: F.filter(
            links, lambda link: link.href.contains(site.team_marker)
        ),
    )
    selected = get(
        F.filter(candidates, lambda links: size(links) >= site.fewest_team_links), 0
    )
    links = tables.select(
        "comp_page_id",
        "league",
        "season",
        posexplode(selected).alias("position", "link"),
    )
    return (
        links.withColumn("team_url", absolute_url(col("link.href"), site.origin))
        .groupBy(*LINK_KEY, "league", "season")
        .agg(
            min_by("link.text", "position").alias("team_name"),
            F.min("position").alias("first"),
        )
        .select(
            *LINK_COLUMNS,
            row_number()
            .over(Window.partitionBy("comp_page_id").orderBy("first"))
            .alias("link_no"),
        )
    )


def parse_pages(
    pages: DataFrame, *passthrough_cols: str, with_rows: bool = True
) -> DataFrame:
    """Return each ``page_id`` with an array of parsed ``tables``, null if the page has no HTML.

    Only closed tables with at least one cell are included. If ``with_rows`` is false, rows are
    counted but not returned.
    """

    def parse_grids(html: str) -> list[tuple]:
        grids = [
            (table.in_comment, *table.grid()) for table in parse_closed_tables(html)
        ]
        return [
            (in_comment, len(rows), header, rows if with_rows else [])
            for in_comment, header, rows in grids
            if any(header + rows)
        ]

    def to_table_struct(grid: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("table_no"),
            grid.in_comment.alias("in_comment"),
            size(grid.header).alias("header_rows"),
            grid.body_rows.alias("body_rows"),
            flatten_headers(grid.header).alias("column_names"),
            grid.rows.alias("rows"),
        )

    parsed = map_column(
        pages.select("page_id", *passthrough_cols, "html"),
        "html",
        parse_grids,
        "grids",
        f"array<struct<in_comment: boolean, body_rows: int, {_GRID_SCHEMA}>>",
    )
    return parsed.select(
        "page_id",
        *passthrough_cols,
        transform("grids", to_table_struct).alias("tables"),
    )


def extract_tables(pages: DataFrame, with_rows: bool = True) -> DataFrame:
    """Return one row per parsed table on each page."""
    tables = parse_pages(pages, with_rows=with_rows).select(
        "page_id", inline_outer("tables")
    )
    return tables.where(isnotnull("table_no"))


def explode_table_rows(tables: DataFrame) -> DataFrame:
    """Explode ``rows`` into a 1-based ``row_no`` and its ``cells``."""
    passthrough_cols = tables.drop("rows").columns
    return (
        tables.select(
            *passthrough_cols, posexplode_outer("rows").alias("row_no", "cells")
        )
        .where(isnotnull("row_no"))
        .withColumn("row_no", col("row_no") + 1)
    )


def select_tables(tables: Column | str, site: SiteConfig = DEFAULT_SITE) -> Column:
    """Select a page's first matching table for each table rule.

    Returns an array of structs with ``kind``, ``table_no``, ``column_names`` and ``rows``. The
    rule's dropped columns are removed from both the column names and the rows.
    """

    def apply_rule(rule: TableRule) -> Column:
        def has_header_keyword(table: Column) -> Column:
            header = lower(array_join(table.column_names, " "))
            return exists(
                lit(list(rule.keywords)), lambda keyword: header.contains(keyword)
            )

        def with_retained_indices(table: Column) -> Column:
            indices = transform(
                table.column_names,
                lambda name, i: when(~name.rlike(rule.dropped_columns), i),
            )
            return struct(
                lit(rule.kind).alias("kind"),
                table.alias("table"),
                array_compact(indices).alias("kept"),
            )

        return transform(
            F.slice(F.filter(tables, has_header_keyword), 1, 1), with_retained_indices
        )

    def prune_columns(selected: Column) -> Column:
        def project_cells(cells: Column) -> Column:
            return transform(selected.kept, lambda i: get(cells, i))

        return struct(
            selected.kind.alias("kind"),
            selected.table.table_no.alias("table_no"),
            project_cells(selected.table.column_names).alias("column_names"),
            transform(selected.table.rows, project_cells).alias("rows"),
        )

    return transform(concat(*map(apply_rule, site.table_rules)), prune_columns)


def resolve_links(
    pages: DataFrame, links: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Join each link to its page's latest fetch, adding a ``status`` and the ``chosen`` tables.

    Only fetches referenced by a link are parsed, and each is parsed once.
    """
    fetches = get_latest_fetches(pages).withColumnRenamed("url", "team_url")
    linked = fetches.join(links, "team_url", "left_semi")
    parsed = parse_pages(
        pages.join(linked, "page_id", "left_semi"), "url", "fetched_at"
    ).select(
        col("url").alias("team_url"),
        "page_id",
        "fetched_at",
        array_size("tables").alias("table_count"),
        select_tables("tables", site).alias("chosen"),
    )
    status = (
        when(isnull("table_count"), "no_page")
        .when(col("table_count") == 0, "no_tables")
        .otherwise("ok")
    )
    return links.join(parsed, "team_url", "left").select(
        *LINK_COLUMNS,
        "link_no",
        "page_id",
        "fetched_at",
        status.alias("status"),
        "chosen",
    )


def team_tables(resolved_links: DataFrame) -> DataFrame:
    """Return one row per resolved link and non-empty selected table."""
    tables = resolved_links.select(
        *resolved_links.drop("status", "chosen").columns, inline_outer("chosen")
    )
    return tables.where(array_size("rows") > 0).drop("table_no")


def recover_malformed_table_rows(pages: DataFrame) -> DataFrame:
    """Recover rows from tables that the strict parser skips or can only parse heuristically.

    ``fault`` is 'cut_off' for an unclosed table, 'nested' for one that contains another table, and
    'unclosed_cells' where rows or cells lack their end tags. ``table_no`` is the position among all
    of the page's table tags. ``complete`` is false for a truncated last row.
    """

    def parse_malformed_tables(html: str) -> list[tuple]:
        return [
            (table_no, table.in_comment, fault, table.cut_in_row, *table.grid())
            for table_no, table in enumerate(parse_tables(html), 1)
            if (fault := table.fault)
        ]

    fields = f"table_no: int, in_comment: boolean, fault: string, cut_in_row: boolean, {_GRID_SCHEMA}"
    malformed = map_column(
        pages.select("page_id", "html"),
        "html",
        parse_malformed_tables,
        "tables",
        f"array<struct<{fields}>>",
    )
    tables = malformed.select("page_id", inline("tables")).withColumns(
        {"column_names": flatten_headers(col("header")), "last_row_no": size("rows")}
    )
    is_truncated = col("cut_in_row") & (col("row_no") == col("last_row_no"))
    return explode_table_rows(tables).select(
        "page_id",
        "table_no",
        "row_no",
        "in_comment",
        "fault",
        (~is_truncated).alias("complete"),
        "column_names",
        "cells",
    )
