"""Jobs that merge scraped rows into the model.

The tables in ``data_dir`` are never modified. Each job commits a new version under ``out_dir``, and
a later job with the same ``out_dir`` continues from that version.
"""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pitchledger.functions.scoring import sum_measures
from pitchledger.kinds import FIXTURES, PLAYER_STATS
from pitchledger.operators.projection import union_by_name
from pitchledger.operators.ranking import last_per_key
from pitchledger.plans.cleaning import (
    Cleaner,
    build_fixture_cleaner,
    build_player_cleaner,
)
from pitchledger.plans.model_checks import (
    compute_row_hashes,
    summarize_table_changes,
    profile_table,
)
from pitchledger.plans.scraped import (
    MATCH_KEY,
    PLAYER_KEY,
    SQUAD_KEY,
    SUMMER_BREAK,
    scraped_before,
)
from pitchledger.plans.standings import summarize_teams
from pitchledger.runtime import materialize, resolve_run_folder
from pitchledger.sources import relational
from pitchledger.sources.model_store import ModelStore, read_model
from pitchledger.sources.schemas import MODEL_SCHEMAS, PLAYER_MEASURES
from pitchledger.sources.sql_stores import get_configured_store
from pitchledger.sources.tables import read_raw
from pitchledger.stages.load import LoadResult, load_batch
from pitchledger.stages.sql_load import upsert_into_store

BOTH_KINDS = (FIXTURES, PLAYER_STATS)


def _clean_and_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    kinds: Collection[str] = BOTH_KINDS,
    tables: Collection[str] = tuple(MODEL_SCHEMAS),
    rebuild: bool = False,
) -> LoadResult:
    store = ModelStore(
        spark, resolve_run_folder(spark, "model", out_dir), seed=data_dir
    )

    def read_and_clean(cleaner: Cleaner) -> DataFrame | None:
        if cleaner.kind not in kinds:
            return None
        return cleaner.typed(read_raw(spark, data_dir, cleaner.kind))

    return load_batch(
        store,
        read_and_clean(build_fixture_cleaner()),
        read_and_clean(build_player_cleaner()),
        tables,
        rebuild,
    )


def load_competitions_seasons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new competitions and seasons, and return all dimension labels."""
    label_columns = {"competitions": "competition", "seasons": "season"}
    load_result = _clean_and_load(spark, data_dir, out_dir, tables=label_columns)
    return union_by_name(
        load_result.keys(table).select(
            lit(label_col).alias("dimension"),
            col(label_col).alias("label"),
            "stored_id",
            "is_new",
        )
        for table, label_col in label_columns.items()
    )


def load_teams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert scraped clubs and opponents that are missing from the model, and return all teams.

    A club is a separate team in each league and season. ``stored_id`` is null for new teams.
    """
    load_result = _clean_and_load(spark, data_dir, out_dir, tables=["teams"])
    return load_result.keys("teams").select(*SQUAD_KEY, "stored_id", "is_new")


def load_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new players with their first-seen position and nationality, and return all players."""
    load_result = _clean_and_load(spark, data_dir, out_dir, [PLAYER_STATS], ["players"])
    return load_result.keys("players").select(
        *PLAYER_KEY, "pos", "nationality", "stored_id", "is_new"
    )


def upsert_player_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest scraped player totals, and return each player's totals and merge action."""
    load_result = _clean_and_load(
        spark, data_dir, out_dir, [PLAYER_STATS], ["player_stats"]
    )
    grouped_by_player = load_result.actions("player_stats").groupBy(
        *PLAYER_KEY, "action"
    )
    return grouped_by_player.agg(*sum_measures(*PLAYER_MEASURES)).select(
        *PLAYER_KEY, *PLAYER_MEASURES, "action"
    )


def load_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new matches, deduplicated across both teams' fixture rows, and return all matches.

    Match attributes come from the home team's earliest scrape, if there is one.
    """
    load_result = _clean_and_load(
        spark, data_dir, out_dir, [FIXTURES], ["football_matches"]
    )
    matches = load_result.keys("football_matches").join(
        load_result.after.competitions, "competition_id", "left"
    )
    return matches.select(
        *MATCH_KEY,
        "kickoff",
        "round_name",
        "venue",
        "competition",
        "stored_id",
        "is_new",
    )


def upsert_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert both teams' results from each match's latest score, and report the merge actions."""
    load_result = _clean_and_load(
        spark, data_dir, out_dir, [FIXTURES], ["match_results"]
    )
    result_key = (*MATCH_KEY, "team")
    latest_results = last_per_key(
        load_result.actions("match_results"), result_key, ["result_id"]
    )
    return latest_results.select(
        *result_key, "goals_for", "goals_against", "outcome", "action"
    )


def build_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild all seven tables from the scraped rows only, and return a summary per team."""
    return summarize_teams(
        _clean_and_load(spark, data_dir, out_dir, rebuild=True).after
    )


def reload_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the scraped rows into all seven stored tables and return row counts per table.

    Stats and results are upserted; the other tables are insert-only.
    """
    return _clean_and_load(spark, data_dir, out_dir).counts()


def publish_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the model to the configured SQL store, then read back and profile each table."""
    store = get_configured_store(spark, out_dir)
    relational.publish(read_model(spark, data_dir), store)
    return union_by_name(
        profile_table(store.read(name), name)
        for name, _ in relational.PUBLISHED_NAMES.values()
    )


def load_sql_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split_at: str = SUMMER_BREAK,
) -> DataFrame:
    """Upsert the scraped rows into the configured SQL store and report the changes per run.

    Missing tables are created first. The first run loads rows scraped before ``split_at`` and the
    second loads the rest. If no store is configured, a new catalog database is used.
    """
    root = resolve_run_folder(spark, "sql-load", out_dir)
    store = get_configured_store(
        spark, out_dir, database=f"football_{uuid.uuid4().hex}"
    )
    relational.create_schema(store)

    def snapshot_row_hashes() -> DataFrame:
        return materialize(compute_row_hashes(relational.read_published(store)))

    snapshots, reports = [snapshot_row_hashes()], []
    for run_no, batch_filter in enumerate(
        (scraped_before(split_at), ~scraped_before(split_at)), 1
    ):
        cleaned = (
            cleaner.typed(read_raw(spark, data_dir, cleaner.kind).where(batch_filter))
            for cleaner in (build_fixture_cleaner(), build_player_cleaner())
        )
        upsert_into_store(store, *cleaned, f"{root}/run-{run_no}")
        snapshots.append(snapshot_row_hashes())
        reports.append(
            summarize_table_changes(*snapshots[-2:]).select(
                lit(run_no).alias("run_no"), "*"
            )
        )
    published_names = {
        table: name for table, (name, _) in relational.PUBLISHED_NAMES.items()
    }
    return union_by_name(reports).replace(published_names, subset="table_name")
