"""Extract per-team and per-league CSV files from stored pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, struct

from pitchledger.operators.merge import generate_surrogate_key
from pitchledger.plans import page_exports
from pitchledger.plans.page_exports import FILE_KEY
from pitchledger.plans.pages import (
    DEFAULT_SITE,
    SiteConfig,
    resolve_links,
    team_links,
    team_tables,
)
from pitchledger.runtime import checkpoint, materialize, side_by_side
from pitchledger.sources.csv_files import (
    list_team_folders,
    with_csv_text,
    write_csv_files,
)
from pitchledger.sources.tables import table_path, write_table


def extract(
    pages: DataFrame,
    root: str,
    site: SiteConfig = DEFAULT_SITE,
    keep_superseded: bool = True,
) -> DataFrame:
    """Overwrite ``files``, ``origins`` and ``links`` under ``root``, and return the link report.

    Each linked page is read once. Pages that are missing or have no table are flagged in the
    report's ``status`` and do not block the others. For ``keep_superseded``, see
    ``page_exports.build_file_index``.
    """
    resolved_links = checkpoint(
        resolve_links(pages, materialize(team_links(pages, site)), site)
    )
    tables = team_tables(resolved_links)
    with side_by_side(pages.sparkSession) as submit:
        report_future = submit(
            write_table,
            page_exports.build_link_report(resolved_links),
            table_path(root, "links"),
        )
        file_index = materialize(page_exports.build_file_index(tables, keep_superseded))
        submit(
            write_table,
            page_exports.get_file_lineage(file_index),
            table_path(root, "origins"),
        )
        write_csv_files(
            page_exports.file_sections(tables, file_index), f"{root}/files", *FILE_KEY
        )
    return report_future.result()


def read_extracted_files(
    spark: SparkSession, root: str, combined: bool = True
) -> DataFrame:
    """Read ``extract`` output as a ``team_files`` table plus ``page_id``, one row per part file.

    A team file's ``scraped_at`` is its page's fetch time. ``combined`` files have no source page.
    The lineage join, id assignment and filtering run before the files are read, to avoid shuffling
    their contents.
    """
    files_df = list_team_folders(spark, f"{root}/files").withColumn(
        "stored_as", struct(*FILE_KEY)
    )
    lineage_df = spark.read.parquet(table_path(root, "origins"))
    joined_df = files_df.drop(*FILE_KEY).join(lineage_df, "stored_as", "left")
    enriched_df = joined_df.withColumns(
        {
            "file_id": generate_surrogate_key(["path"]),
            **{name: coalesce(name, f"stored_as.{name}") for name in FILE_KEY},
            "scraped_at": coalesce("fetched_at", "scraped_at"),
        }
    )
    selected_df = enriched_df if combined else enriched_df.where(isnotnull("page_id"))
    return with_csv_text(selected_df.drop("stored_as", "fetched_at")).select(
        "file_id", *FILE_KEY, "folder", "scraped_at", "csv_text", "page_id"
    )
