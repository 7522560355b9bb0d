"""Jobs that extract links, tables and CSV files from stored web pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from pitchledger.plans import pages
from pitchledger.runtime import checkpoint, resolve_run_folder
from pitchledger.sources.tables import read_with_min_parallelism, read_table
from pitchledger.stages.extract import extract


def extract_team_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract team links from the latest fetch of each competition page.

    Links come from the page's first table with at least ten team links and are deduplicated by URL.
    """
    return pages.team_links(read_table(spark, data_dir, "site_pages"))


def extract_table_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata and flattened headers for every table, including those in HTML comments.

    Multi-level headers are joined from top to bottom, and empty headers are named by position.
    """
    site_pages = read_with_min_parallelism(spark, data_dir, "site_pages")
    return pages.extract_tables(site_pages, with_rows=False).drop("rows")


def extract_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell text of every table row below the header, repeating spanned cells."""
    tables = pages.extract_tables(
        read_with_min_parallelism(spark, data_dir, "site_pages")
    )
    return pages.explode_table_rows(tables.select("page_id", "table_no", "rows"))


def classify_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's player table and fixtures table, and list the columns to keep.

    For each kind, the first table with a matching keyword anywhere in its header is selected.
    """
    parsed_pages = pages.parse_pages(
        read_with_min_parallelism(spark, data_dir, "site_pages"), with_rows=False
    )
    return parsed_pages.select("page_id", inline(pages.select_tables("tables"))).select(
        "page_id", "kind", "table_no", col("column_names").alias("kept_columns")
    )


def extract_team_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract player and fixture rows from each linked team page, tagged with the team name.

    Only a page's latest fetch is used, even if it failed. Total rows and repeated headers are kept.
    """
    site_pages = read_with_min_parallelism(spark, data_dir, "site_pages")
    resolved_links = pages.resolve_links(
        site_pages, checkpoint(pages.team_links(site_pages))
    )
    return pages.explode_table_rows(pages.team_tables(resolved_links)).select(
        *pages.LINK_KEY,
        "kind",
        "row_no",
        "league",
        "season",
        "team_name",
        "page_id",
        "column_names",
        "cells",
    )


def salvage_broken_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows from truncated, nested and improperly closed tables, tagged with the defect."""
    return pages.recover_malformed_table_rows(
        read_with_min_parallelism(spark, data_dir, "site_pages")
    )


def salvage_damaged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows from malformed tables in ``damaged_pages``, tagged with the defect."""
    return pages.recover_malformed_table_rows(
        read_with_min_parallelism(spark, data_dir, "damaged_pages")
    )


def run_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the team tables as per-team and combined CSV files, and return each link's status.

    Missing pages are skipped with status 'no_page', and pages without tables with 'no_tables'.
    """
    root = resolve_run_folder(spark, "extract", out_dir)
    return extract(read_with_min_parallelism(spark, data_dir, "site_pages"), root)
