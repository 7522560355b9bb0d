"""Ingest CSV files from team folders into the ``team_files`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, raise_error, struct

from pitchledger.functions.cells import null_to_zero
from pitchledger.operators.merge import generate_surrogate_key
from pitchledger.sources import paths
from pitchledger.sources.csv_files import read_team_folders
from pitchledger.sources.schemas import SCHEMAS
from pitchledger.sources.tables import empty_table, read_table, table_path

TABLE = "team_files"
FILE_KEY_COLUMNS = ("league", "season", "folder", "file_name", "scraped_at")


def ingest(
    spark: SparkSession,
    root: str,
    data_dir: str,
    league: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Append the files under ``root`` to the table in ``data_dir`` and return the full table.

    A previously ingested file is appended again only if it has been modified. ``league`` and
    ``season`` may be omitted if the folder paths contain them, as in the extract stage's output.
    """
    path = table_path(data_dir, TABLE)
    table_exists = paths.exists(spark, path)
    existing_df = (
        read_table(spark, data_dir, TABLE)
        if table_exists
        else empty_table(spark, SCHEMAS[TABLE])
    )
    (max_file_id,) = existing_df.agg(null_to_zero(F.max("file_id"))).first()
    file_key = struct(*FILE_KEY_COLUMNS).alias("delivery")
    metadata_columns = {
        name: coalesce(
            lit(override), name, raise_error(f"Name the {name} of these files.")
        )
        for name, override in (("league", league), ("season", season))
    }
    incoming_df = read_team_folders(spark, root).withColumns(metadata_columns)
    new_df = incoming_df.select("*", file_key).join(
        existing_df.select(file_key), "delivery", "left_anti"
    )
    with_ids_df = new_df.withColumn(
        "file_id", max_file_id + generate_surrogate_key(["path"])
    )
    with_ids_df.select(*existing_df.columns).write.mode("append").parquet(path)
    return read_table(spark, data_dir, TABLE)
