"""Jobs that ingest source team files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, octet_length

from pitchledger.functions.text import team_name_from_folder
from pitchledger.kinds import ALL_TEAMS, GENERIC, PLAYER_STATS
from pitchledger.operators.projection import union_by_name
from pitchledger.plans import cleaning, files, open_columns
from pitchledger.runtime import resolve_run_folder
from pitchledger.sources import paths
from pitchledger.sources.csv_files import materialize_as_csv
from pitchledger.sources.tables import (
    read_with_min_parallelism,
    read_table,
    table_path,
    write_table,
)
from pitchledger.stages import tiers


def _read_parsed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.build_bronze_files(
        read_with_min_parallelism(spark, data_dir, "team_files")
    )


def _read_files_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union ``team_files`` and ``archive_files`` (if present), with the table name in ``source``."""
    archive_tables = ["archive_files"] * paths.exists(
        spark, table_path(data_dir, "archive_files")
    )
    return union_by_name(
        read_with_min_parallelism(spark, data_dir, table).withColumn(
            "source", lit(table)
        )
        for table in ("team_files", *archive_tables)
    )


def scan_team_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source CSV files outside the tier folders, inferring ``kind`` from the file name."""
    return files.list_files(read_table(spark, data_dir, "team_files")).select(
        "file_id",
        "league",
        "season",
        "folder",
        "file_name",
        "kind",
        "combined",
        team_name_from_folder("folder").alias("folder_team"),
        octet_length("csv_text").cast("long").alias("size_bytes"),
    )


def land_bronze(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append records from files not yet ingested to BRONZE, as strings with lineage columns."""
    path = f"{resolve_run_folder(spark, 'tiers', out_dir)}/BRONZE"
    bronze = tiers.land_new_files(
        read_with_min_parallelism(spark, data_dir, "team_files"), path
    )
    records = files.explode_records(
        bronze, "file_id", "folder", "file_name", "column_names"
    )
    return records.select(
        "file_id", "line_no", "folder", "file_name", "column_names", "cells"
    )


def quarantine_bad_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine each malformed file in full with a reason, and write the records of valid files.

    The output table has the partitions ``verdict=accepted`` and ``verdict=quarantine``.
    """
    path = table_path(resolve_run_folder(spark, "screened-files", out_dir), "files")
    validated_files = tiers.validate_files(
        read_with_min_parallelism(spark, data_dir, "team_files"), path
    )
    return validated_files.select(
        "file_id",
        "kind",
        isnull("reason").alias("accepted"),
        "reason",
        col("record_count").alias("records"),
    )


def canonical_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header in the player and fixture files to its canonical column name.

    Columns of a file that map to the same name are flagged ``shared`` and coalesced left to right.
    """
    return files.build_header_map(
        _read_parsed_files(spark, data_dir).where(col("kind") != GENERIC)
    )


def union_stats_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the per-team player files by column name and write one CSV table of string values."""
    per_team_files = _read_parsed_files(spark, data_dir).where(~col("combined"))
    rows = files.raw_rows(per_team_files, PLAYER_STATS)
    columns = (*cleaning.build_player_cleaner().columns, "team_url")
    path = f"{resolve_run_folder(spark, 'combined', out_dir)}/{ALL_TEAMS}_{PLAYER_STATS}.csv"
    return materialize_as_csv(
        rows.withColumnRenamed("team_name", "team").select(*columns), path
    )


def clean_generic_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write files of unknown kind to SILVER, dropping duplicates and filling numeric nulls with 0.

    A column is numeric only if it is numeric throughout its file. The result has one row per cell.
    """
    cleaned = cleaning.clean_generic(_read_parsed_files(spark, data_dir))
    path = table_path(f"{resolve_run_folder(spark, 'tiers', out_dir)}/SILVER", GENERIC)
    return cleaning.explode_generic_cells(write_table(cleaned, path))


def run_tiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    literal: bool = False,
) -> DataFrame:
    """Build BRONZE, SILVER and GOLD from the source files and return row counts per file and tier.

    Invalid files are quarantined with the reason in ``status``. GOLD excludes them, as well as the
    all-teams files, which only duplicate the per-team files.
    """
    team_files = read_with_min_parallelism(spark, data_dir, "team_files")
    root = resolve_run_folder(spark, "tiers", out_dir)
    return tiers.build_tiers(team_files, root, literal=literal).row_counts()


def detect_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one date format per fixtures file, including archived files, and parse its dates.

    The format that parses the most records is chosen. Ambiguous files default to month-first.
    """
    return open_columns.parse_fixture_dates(
        files.build_bronze_files(_read_files_with_archive(spark, data_dir))
    )


def silver_all_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write fixture and player files to SILVER, preserving each file's exact set of columns."""
    root = resolve_run_folder(spark, "tiers", out_dir)
    silver = tiers.build_dynamic_silver(_read_files_with_archive(spark, data_dir), root)
    records = silver.select(*open_columns.SOURCE_LINE, "kind", "measures", "texts")
    return open_columns.maps_to_arrays(records)


def files_to_gold_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the files through the tiers into two combined CSV files and read them back.

    Each has the union of its kind's source columns and is deduplicated by fixture or player.
    """
    root = resolve_run_folder(spark, "tiers", out_dir)
    silver = tiers.build_dynamic_silver(_read_files_with_archive(spark, data_dir), root)
    return open_columns.maps_to_arrays(tiers.write_gold_csv(silver, root))
