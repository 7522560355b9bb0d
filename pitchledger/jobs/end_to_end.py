"""End-to-end pipeline jobs. Each stage reads the previous stage's output.

Every stage overwrites its own output, so an interrupted job can safely be rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchledger.functions.scoring import sum_measures
from pitchledger.kinds import FIXTURES, PLAYER_STATS
from pitchledger.plans.natural_keys import get_teams_with_natural_key
from pitchledger.plans.page_exports import FILE_KEY
from pitchledger.plans.reports import (
    get_top_scorer_per_team,
    aggregate_results,
    compute_standings_totals,
)
from pitchledger.plans.scraped import SQUAD_KEY
from pitchledger.plans.standings import compute_season_totals
from pitchledger.runtime import resolve_run_folder
from pitchledger.sources.model_store import ModelStore
from pitchledger.sources.tables import read_with_min_parallelism
from pitchledger.stages.extract import extract, read_extracted_files
from pitchledger.stages.load import load_batch
from pitchledger.stages.tiers import build_tiers


def pages_to_tiers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the stored pages to named CSV files, clean them and return row counts per file.

    If several links map to one team file, only the last is written. GOLD precedence is by file name.
    """
    root = resolve_run_folder(spark, "pages-to-tiers", out_dir)
    extract(
        read_with_min_parallelism(spark, data_dir, "site_pages"),
        f"{root}/csv",
        keep_superseded=False,
    )
    part_files = read_extracted_files(spark, f"{root}/csv")
    row_counts = build_tiers(
        part_files, f"{root}/tiers", file_order=FILE_KEY
    ).row_counts(*FILE_KEY, "combined")
    grouped_by_file = row_counts.groupBy(*FILE_KEY, "kind", "combined", "status")
    return grouped_by_file.agg(*sum_measures("bronze_rows", "silver_rows", "gold_rows"))


def pages_to_league_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract, clean and load the stored pages, then return standings per league and season."""
    root = resolve_run_folder(spark, "pages-to-table", out_dir)
    extract(read_with_min_parallelism(spark, data_dir, "site_pages"), f"{root}/csv")
    per_team_files = read_extracted_files(spark, f"{root}/csv", combined=False)
    tiers = build_tiers(per_team_files, f"{root}/tiers", (FIXTURES, PLAYER_STATS))

    def get_loadable_rows(kind: str) -> DataFrame:
        """Use ``page_id`` as ``file_id`` so that storage order breaks ties on fetch time."""
        rows = tiers.loadable(kind).join(
            tiers.bronze.select("file_id", "page_id"), "file_id"
        )
        return rows.withColumn("file_id", col("page_id"))

    league_matches = get_loadable_rows(FIXTURES).where(col("comp") == col("league"))
    store = ModelStore(spark, f"{root}/model")
    model = load_batch(
        store, league_matches, get_loadable_rows(PLAYER_STATS), rebuild=True
    ).after
    team_totals = aggregate_results(model.match_results, "team_id")
    return compute_standings_totals(
        team_totals.join(get_teams_with_natural_key(model), "team_id"), *SQUAD_KEY
    )


def files_to_top_scorers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and load the source player files, then return each squad's top scorer."""
    root = resolve_run_folder(spark, "files-to-scorers", out_dir)
    tiers = build_tiers(
        read_with_min_parallelism(spark, data_dir, "team_files"),
        f"{root}/tiers",
        [PLAYER_STATS],
    )
    load_result = load_batch(
        ModelStore(spark, f"{root}/model"),
        players=tiers.loadable(PLAYER_STATS),
        tables=["player_stats"],
        rebuild=True,
    )
    return get_top_scorer_per_team(compute_season_totals(load_result.after), *SQUAD_KEY)


def files_to_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the source files, merge them into the model and return row counts per table."""
    root = resolve_run_folder(spark, "files-to-model", out_dir)
    tiers = build_tiers(
        read_with_min_parallelism(spark, data_dir, "team_files"), f"{root}/tiers"
    )
    store = ModelStore(spark, f"{root}/model", seed=data_dir)
    return load_batch(
        store, tiers.loadable(FIXTURES), tiers.loadable(PLAYER_STATS)
    ).counts()
