"""Build the medallion tiers from delivered files: raw BRONZE, cleaned SILVER and combined GOLD."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_filter,
    when,
)

from pitchledger.functions.cells import as_number, null_to_zero
from pitchledger.kinds import FIXTURES, GENERIC, KINDS, PLAYER_STATS
from pitchledger.operators.projection import union_by_name
from pitchledger.plans import open_columns
from pitchledger.plans.cleaning import (
    Cleaner,
    clean_generic,
    build_fixture_cleaner,
    build_player_cleaner,
)
from pitchledger.plans.files import build_bronze_files, raw_rows, record_count
from pitchledger.plans.scraped import validation_status
from pitchledger.runtime import run_concurrently
from pitchledger.sources import paths
from pitchledger.sources.csv_files import materialize_as_csv
from pitchledger.sources.schemas import OPTIONAL_PLAYER_NUMERIC_COLUMNS
from pitchledger.sources.tables import table_path, write_table


def validate_files(files_df: DataFrame, path: str) -> DataFrame:
    """Write valid files' records and invalid files' raw text, partitioned by ``verdict``."""
    bronze = build_bronze_files(files_df)
    validated_df = bronze.withColumn("record_count", record_count()).withColumns(
        {
            "verdict": validation_status(),
            "records": when(isnull("reason"), col("records")),
        }
    )
    return write_table(validated_df, path, "verdict")


def land_new_files(files_df: DataFrame, path: str) -> DataFrame:
    """Append new files to the BRONZE table at ``path`` and return the full table.

    Each file is stored as one row, so an interrupted run never ingests part of a file.
    """
    spark = files_df.sparkSession
    if paths.exists(spark, path):
        existing_ids_df = spark.read.schema("file_id bigint").parquet(path)
        files_df = files_df.join(existing_ids_df, "file_id", "left_anti")
    bronze = build_bronze_files(files_df)
    bronze.write.mode("append").partitionBy("kind").parquet(path)
    return spark.read.schema(bronze.schema).parquet(path)


@dataclass(frozen=True)
class Tiers:
    """The tiers as read back from storage. ``silver`` and ``gold`` hold one table per file kind."""

    bronze: DataFrame
    silver: dict[str, DataFrame]
    gold: dict[str, DataFrame]

    def loadable(self, kind: str) -> DataFrame:
        """Return the SILVER rows of ``kind`` that come from accepted single-team files."""
        return self.silver[kind].where(col("accepted") & ~col("combined"))

    def row_counts(self, *lineage_columns: str) -> DataFrame:
        """Return each file's status and row count per tier. Differences are removed duplicates."""
        tiers = {"silver_rows": self.silver, "gold_rows": self.gold}
        tier_rows_df = union_by_name(
            df.select("file_id", lit(True).alias(tier))
            for tier, tables in tiers.items()
            for df in tables.values()
        )
        counts_df = tier_rows_df.groupBy("file_id").agg(
            *(count(tier).alias(tier) for tier in tiers)
        )
        files_df = self.bronze.select(
            "file_id",
            *lineage_columns,
            "kind",
            coalesce("reason", lit("ok")).alias("status"),
            record_count().alias("bronze_rows"),
        )
        return files_df.join(counts_df, "file_id", "left").fillna(0)


def _write_quarantine(bronze: DataFrame, root: str) -> None:
    rejected_df = bronze.where(isnotnull("reason")).drop(
        "column_names", "canonical_names", "records"
    )
    write_table(rejected_df, table_path(root, "quarantine"))


def _cast_optional_measures(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Move ``measures`` from the ``further`` map to numeric columns, null if absent from a file."""
    extra_fields = col("further")
    measure_columns = {
        name: when(
            map_contains_key(extra_fields, name),
            null_to_zero(as_number(extra_fields[name])),
        )
        for name in measures
    }
    remaining_fields = map_filter(extra_fields, lambda name, _: ~name.isin(*measures))
    return rows.withColumns({**measure_columns, "further": remaining_fields})


def build_tiers(
    files_df: DataFrame,
    root: str,
    kinds: Sequence[str] = KINDS,
    literal: bool = False,
    file_order: Sequence[str] = ("scraped_at", "file_id"),
) -> Tiers:
    """Rebuild the tiers under ``root`` for the given file ``kinds``, each from the previous tier.

    Every table is fully overwritten, so rerunning after a failure leaves no partial or duplicate
    data. Rejected files go to ``quarantine`` with their text and rejection reason. Deliveries that
    tie on ``file_order`` are treated as parts of one file, and GOLD prefers the earlier file.
    """
    selected_df = build_bronze_files(files_df).where(col("kind").isin(*kinds))
    bronze = write_table(selected_df, f"{root}/BRONZE", "kind")
    tiers = Tiers(bronze, silver={}, gold={})

    def write_silver_and_gold(cleaner: Cleaner, *optional_measures: str) -> None:
        kind = cleaner.kind
        columns = (
            *cleaner.columns,
            *optional_measures,
            "further",
            "file_name",
            "scraped_at",
        )
        cleaned_df = cleaner.silver(
            raw_rows(bronze, kind), isnotnull("reason"), file_order
        )
        silver = _cast_optional_measures(cleaned_df, optional_measures).select(
            *columns, "combined", isnull("reason").alias("accepted")
        )
        tiers.silver[kind] = write_table(silver, table_path(f"{root}/SILVER", kind))
        gold = cleaner.combine(
            tiers.loadable(kind).select(*columns), (*file_order, "line_no")
        )
        tiers.gold[kind] = write_table(gold, table_path(f"{root}/GOLD", f"all_{kind}"))

    def write_generic_silver() -> None:
        silver = clean_generic(bronze)
        tiers.silver[GENERIC] = write_table(
            silver, table_path(f"{root}/SILVER", GENERIC)
        )

    writers = {
        FIXTURES: partial(write_silver_and_gold, build_fixture_cleaner(literal)),
        PLAYER_STATS: partial(
            write_silver_and_gold,
            build_player_cleaner(),
            *OPTIONAL_PLAYER_NUMERIC_COLUMNS,
        ),
        GENERIC: write_generic_silver,
    }
    write_quarantine = partial(_write_quarantine, bronze, root)
    run_concurrently(
        files_df.sparkSession, [*(writers[kind] for kind in kinds), write_quarantine]
    )
    return tiers


def build_dynamic_silver(files_df: DataFrame, root: str) -> DataFrame:
    """Rebuild BRONZE, the quarantine and a SILVER table of ``open_columns`` records; return SILVER.

    Each input file must have a ``source`` and a ``file_id`` that is unique within that source.
    """
    bronze = write_table(build_bronze_files(files_df), f"{root}/BRONZE", "kind")
    silver = open_columns.silver(bronze)
    path = table_path(f"{root}/SILVER", "all_columns")
    writers = [
        partial(write_table, silver, path, "kind"),
        partial(_write_quarantine, bronze, root),
    ]
    return run_concurrently(files_df.sparkSession, writers)[0]


def write_gold_csv(silver: DataFrame, root: str) -> DataFrame:
    """Overwrite each kind's GOLD CSV from dynamic-schema SILVER; return the records read back."""

    def write_combined_csv(kind: str) -> DataFrame:
        candidates_df = open_columns.filter_gold_candidates(silver, kind)
        columns = open_columns.infer_record_columns(candidates_df)
        gold = open_columns.gold(candidates_df, kind, columns)
        written_df = materialize_as_csv(gold, f"{root}/GOLD/all_{kind}.csv")
        return open_columns.gold_table_to_records(written_df, kind, columns)

    writers = [partial(write_combined_csv, kind) for kind in (FIXTURES, PLAYER_STATS)]
    return union_by_name(run_concurrently(silver.sparkSession, writers))
