"""Played matches, deduplicated and joined to their latest scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, lower, max_by, struct, when

from pitchledger.functions.text import trim_whitespace
from pitchledger.operators.ranking import last_per_key
from pitchledger.plans.natural_keys import get_team_names
from pitchledger.sources.model import Model


def get_matches_with_team_names(model: Model) -> DataFrame:
    """Return matches between known teams, with team names and a ``neutral`` venue flag."""
    return (
        model.football_matches.join(get_team_names(model, "home_"), "home_team_id")
        .join(get_team_names(model, "away_"), "away_team_id")
        .withColumn("neutral", lower(trim_whitespace("venue")).eqNullSafe("neutral"))
    )


def get_latest_results(results: DataFrame) -> DataFrame:
    """Return the most recently stored result for each match and team."""
    value_cols = ("goals_for", "goals_against", "outcome")
    return results.groupBy("match_id", "team_id").agg(
        F.max("result_id").alias("result_id"),
        *(max_by(name, "result_id").alias(name) for name in value_cols),
    )


def get_played_matches(model: Model) -> DataFrame:
    """Return matches with ``home_goals`` and ``away_goals`` from the home team's latest result.

    A cross-border match is stored once per league; deduplication keeps the latest record.
    """
    scores = get_latest_results(model.match_results).select(
        "match_id",
        col("team_id").alias("home_team_id"),
        col("goals_for").alias("home_goals"),
        col("goals_against").alias("away_goals"),
    )
    played_matches = (
        get_matches_with_team_names(model)
        .where(col("home_team") != col("away_team"))
        .join(scores.dropna(), ["match_id", "home_team_id"])
    )
    return last_per_key(
        played_matches, ["match_date", "home_team", "away_team"], ["match_id"]
    )


def explode_sides(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per team, with ``side``, ``team`` and ``opponent``."""

    def to_side_struct(side: str, opponent_side: str) -> Column:
        return struct(
            lit(side).alias("side"),
            col(f"{side}_team").alias("team"),
            col(f"{opponent_side}_team").alias("opponent"),
        )

    return matches.select(
        "*",
        inline(array(to_side_struct("home", "away"), to_side_struct("away", "home"))),
    )


def to_team_appearances(played_matches: DataFrame) -> DataFrame:
    """Return one row per played match and team, with ``goals_for`` and ``goals_against``."""

    def select_goals(if_home: str, if_away: str) -> Column:
        is_home = col("side") == "home"
        return when(is_home, col(if_home)).otherwise(col(if_away)).cast("long")

    return explode_sides(played_matches).withColumns(
        {
            "goals_for": select_goals("home_goals", "away_goals"),
            "goals_against": select_goals("away_goals", "home_goals"),
        }
    )
