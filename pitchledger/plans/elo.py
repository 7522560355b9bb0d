"""Elo ratings, updated at the end of each calendar month from the ratings at its start."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    stack,
    trunc,
    unix_date,
    when,
)

from pitchledger.functions.scoring import sum_measures
from pitchledger.plans.played import get_played_matches
from pitchledger.plans.ratings import AVERAGE_RATING, RATING_SCALE
from pitchledger.runtime import IterationCheckpointer, materialize
from pitchledger.sources.model import Model

K_FACTOR = 20.0
FRIENDLIES = "Club Friendlies"


def get_competitive_matches(model: Model) -> DataFrame:
    """Return played matches, excluding known friendlies."""
    friendlies = model.competitions.where(col("competition") == FRIENDLIES)
    return get_played_matches(model).join(friendlies, "competition_id", "left_anti")


def _aggregate_monthly_pairings(played_matches: DataFrame) -> DataFrame:
    home = col("home_goals")
    away = col("away_goals")
    score = when(home > away, 1.0).when(home == away, 0.5).otherwise(0.0)
    month = unix_date(trunc("match_date", "month")).alias("month")
    return played_matches.groupBy(month, "home_team", "away_team").agg(
        count("*").alias("played"), F.sum(score).alias("score")
    )


def compute_elo_ratings(played_matches: DataFrame) -> DataFrame:
    """Compute each team's match count and latest Elo rating.

    One job per month updates all teams together and reads only that month's partition of pairings.
    """
    pairings = materialize(
        _aggregate_monthly_pairings(played_matches).hint("rebalance", "month"), "month"
    )
    months = sorted(month for (month,) in pairings.select("month").distinct().collect())
    expected_score = 1 / (
        1 + 10 ** ((col("away_rating") - col("home_rating")) / RATING_SCALE)
    )
    delta = K_FACTOR * (col("score") - col("played") * expected_score)
    changes = stack(lit(2), "home_team", lit(0), delta, "away_team", lit(0), -delta)
    checkpointer = IterationCheckpointer()
    aggregates = sum_measures("played", "rating")
    ratings = checkpointer.write(
        pairings.select(
            explode(array("home_team", "away_team")).alias("team"), "played"
        )
        .groupBy("team")
        .agg(*sum_measures("played"), lit(AVERAGE_RATING).alias("rating"))
    )
    for month in months:
        month_pairings = pairings.where(col("month") == month)
        for side in ("home", "away"):
            prev_ratings = ratings.drop("played").toDF(f"{side}_team", f"{side}_rating")
            month_pairings = month_pairings.join(prev_ratings, f"{side}_team")
        ratings = checkpointer.write(
            ratings.union(month_pairings.select(changes))
            .groupBy("team")
            .agg(*aggregates)
        )
    return ratings
