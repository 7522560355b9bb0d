"""Integrity checks and repairs for the stored model, whose key constraints are not enforced."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from pitchledger.functions.scoring import outcome, sum_measures
from pitchledger.operators.projection import union_by_name
from pitchledger.operators.skew import salted_join
from pitchledger.plans.played import get_latest_results
from pitchledger.sources.model import FOREIGN_KEYS, ID_COLUMNS, UNIQUE_KEYS, Model
from pitchledger.sources.schemas import MODEL_SCHEMAS, PLAYER_MEASURES

GOAL_COLUMNS = {"player_stats": "goals", "match_results": "goals_for"}


def _format_violations(df: DataFrame, table: str, rule: Column | str) -> DataFrame:
    return df.select(
        lit(table).alias("table_name"),
        col(ID_COLUMNS[table]).alias("row_id"),
        lit(rule).alias("rule"),
    )


def find_duplicate_keys(
    df: DataFrame, table: str, keep_newest: bool = False
) -> DataFrame:
    """Return all but the oldest (or newest) row per natural key, with its id as ``kept_id``."""
    key = UNIQUE_KEYS[table]
    id_column = ID_COLUMNS[table]
    kept_id = F.max(id_column) if keep_newest else F.min(id_column)
    key_counts = df.groupBy(*key).agg(
        kept_id.alias("kept_id"), count("*").alias("copies")
    )
    duplicate_keys = key_counts.where(col("copies") > 1).drop("copies")
    duplicates = salted_join(df, duplicate_keys, key, [id_column], salts=2)
    return duplicates.where(col(id_column) != col("kept_id"))


def merge_duplicate_stats(stats: DataFrame) -> DataFrame:
    """Sum stats into one row per player, keeping the oldest id. All-null measures stay null."""
    sums = (F.sum(name).cast("int").alias(name) for name in PLAYER_MEASURES)
    players = stats.groupBy("player_id").agg(F.min("stats_id").alias("stats_id"), *sums)
    return players.select(*MODEL_SCHEMAS["player_stats"].names)


def remap_foreign_key(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with its ``kept_id`` from ``id_mapping``, if it has one."""
    joined = df.join(id_mapping.toDF(column, "kept_id"), column, "left")
    return joined.withColumn(column, coalesce("kept_id", column)).select(*df.columns)


def _find_key_violations(model: Model, table: str) -> Iterator[DataFrame]:
    df = model[table]
    yield _format_violations(find_duplicate_keys(df, table), table, "repeated_key")
    for column, parent in FOREIGN_KEYS[table].items():
        parent_ids = model[parent].select(col(ID_COLUMNS[parent]).alias(column))
        yield _format_violations(
            df.join(parent_ids, column, "left_anti"), table, "dangling"
        )


def _find_match_violations(model: Model) -> Iterator[DataFrame]:
    matches = model.football_matches
    results = model.match_results
    team_ids = array("home_team_id", "away_team_id")
    match_teams = matches.select("match_id", explode(team_ids).alias("team_id"))
    missing_results = match_teams.join(
        results.select(*match_teams.columns).distinct(),
        match_teams.columns,
        "left_anti",
    )
    yield _format_violations(missing_results, "football_matches", "missing_result")

    wrong_team_results = results.join(matches, "match_id").where(
        ~array_contains(team_ids, col("team_id"))
    )
    yield _format_violations(wrong_team_results, "match_results", "wrong_team")

    is_consistent = col("outcome") == outcome(col("goals_for"), col("goals_against"))
    rule = when(is_consistent.isNull(), "incomplete").otherwise("wrong_outcome")
    yield _format_violations(
        results.where(~is_consistent.eqNullSafe(True)), "match_results", rule
    )


def audit(model: Model) -> DataFrame:
    """Return one row per stored row and integrity rule that it violates."""
    with_stats = model.player_stats.select("player_id").distinct()
    without_stats = model.players.join(with_stats, "player_id", "left_anti")
    return union_by_name(
        [
            *(
                violations
                for table in UNIQUE_KEYS
                for violations in _find_key_violations(model, table)
            ),
            _format_violations(without_stats, "players", "no_stats"),
            *_find_match_violations(model),
        ]
    ).distinct()


def repair_stale_results(model: Model) -> DataFrame:
    """Return corrected rows for the latest results that conflict with the opponent's score."""
    latest_results = get_latest_results(model.match_results).where(
        isnotnull("goals_for")
    )
    matches = model.football_matches.where(col("home_team_id") != col("away_team_id"))
    for side in ("home", "away"):
        side_results = latest_results.select(
            "match_id", col("team_id").alias(f"{side}_team_id"), struct("*").alias(side)
        )
        matches = matches.join(side_results, ["match_id", f"{side}_team_id"])

    def build_repair(result: Column, opponent_result: Column) -> Column:
        return struct(
            *(
                result[name].alias(name)
                for name in ("result_id", "match_id", "team_id", "goals_for")
            ),
            opponent_result.goals_for.alias("goals_against"),
            outcome(result.goals_for, opponent_result.goals_for).alias("outcome"),
            result.goals_against.alias("old_goals_against"),
            result.outcome.alias("old_outcome"),
        )

    home, away = col("home"), col("away")
    return matches.select(
        inline(array(build_repair(home, away), build_repair(away, home)))
    ).where(
        ~col("goals_against").eqNullSafe(col("old_goals_against"))
        | ~col("outcome").eqNullSafe(col("old_outcome"))
    )


def apply_repairs(results: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return the results with the repaired rows upserted by ``result_id``."""
    unchanged = results.join(repairs, "result_id", "left_anti")
    return unchanged.unionByName(repairs.select(*results.columns))


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row of summary statistics for comparing two copies of a table."""
    id_column = df.columns[0]
    null_count = sum(isnull(column).cast("long") for column in df.columns)
    lengths = [
        F.length(column) for column, data_type in df.dtypes if data_type == "string"
    ]
    char_count = sum(
        (coalesce(length, lit(0)) for length in lengths), lit(0).cast("long")
    )
    return df.withColumns({"null_cells": null_count, "text_chars": char_count}).agg(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        F.min(id_column).alias("min_id"),
        F.max(id_column).alias("max_id"),
        *sum_measures("null_cells", "text_chars"),
    )


def compute_row_hashes(model: Model) -> DataFrame:
    """Return the id, natural key hash, content hash and goals of every row in every table."""
    return union_by_name(
        model[table].select(
            lit(table).alias("table_name"),
            col(ID_COLUMNS[table]).alias("row_id"),
            xxhash64(to_json(struct(*key))).alias("natural_key"),
            xxhash64(to_json(struct("*"))).alias("content"),
            (col(GOAL_COLUMNS[table]) if table in GOAL_COLUMNS else lit(0)).alias(
                "goals"
            ),
        )
        for table, key in UNIQUE_KEYS.items()
    )


def summarize_table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``compute_row_hashes`` snapshots.

    Returns each table's total, retained and changed row counts, and its total goals.
    """
    previous_hashes = before.drop("goals").withColumnRenamed("content", "earlier")
    joined = after.join(
        previous_hashes, ["table_name", "row_id", "natural_key"], "left"
    )
    tables = after.sparkSession.range(1).select(explode(lit(list(UNIQUE_KEYS))))
    return (
        joined.unionByName(tables.toDF("table_name"), allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            count("content").alias("row_count"),
            count("earlier").alias("rows_kept"),
            count_if(col("content") != col("earlier")).alias("rows_changed"),
            *sum_measures("goals"),
        )
    )
