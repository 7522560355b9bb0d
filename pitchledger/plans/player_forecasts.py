"""Forecast each player's goals in the latest season, given their appearances.

The estimate starts from the overall goals per appearance and is adjusted in turn for position,
club and player. Each adjustment is the ratio of actual to expected goals in earlier seasons,
shrunk towards 1 by a pseudo-count prior, so a group with no history gets no adjustment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
)

from pitchledger.functions.scoring import sum_measures
from pitchledger.operators.skew import salted_join
from pitchledger.plans.reports import aggregate_player_stats
from pitchledger.plans.squads import PERSON_KEY, get_player_seasons
from pitchledger.runtime import checkpoint, materialize
from pitchledger.sources.model import Model

# Pseudo-counts, in goals, that shrink each adjustment factor towards 1.
POSITION_PRIOR = 2.0
CLUB_PRIOR = 20.0
PLAYER_PRIOR = 4.0


def _adjust_rate_by_group(
    df: DataFrame, group_cols: tuple[str, ...], prior_goals: float, salts: int
) -> DataFrame:
    """Scale ``rate`` by the group's smoothed actual-to-expected goal ratio in earlier seasons."""
    keyed = df.withColumn("group", struct(*group_cols))
    actual = greatest(F.sum("goals"), lit(0))
    expected = F.sum(col("rate") * col("appearances"))
    factors = (
        keyed.where(~col("held_out"))
        .groupBy("group")
        .agg(((actual + prior_goals) / (expected + prior_goals)).alias("factor"))
    )
    adjusted_rate = col("rate") * coalesce("factor", lit(1.0))
    joined = salted_join(keyed, factors, ["group"], ["pos", "team"], "left", salts)
    return joined.withColumn("rate", adjusted_rate).select(*df.columns)


def forecast_player_goals(model: Model) -> DataFrame:
    """Return the latest season's players with ``predicted_goals`` and unadjusted ``baseline``."""
    players = materialize(
        get_player_seasons(model).join(aggregate_player_stats(model), "player_id")
    )
    (latest_season,) = players.agg(F.max("season")).first()
    players = players.withColumns(
        {
            "held_out": col("season") == lit(latest_season),
            "appearances": greatest("matches_played", lit(0)),
        }
    )
    # Adjust for position and club on aggregates, so only the player adjustment needs every row.
    role_key = ("pos", "team", "held_out")
    roles = materialize(
        players.groupBy(*role_key).agg(*sum_measures("goals", "appearances"))
    )
    goals_per_appearance = greatest(
        try_divide(F.sum("goals"), F.sum("appearances")), lit(0.0)
    )
    (base_rate,) = roles.where(~col("held_out")).agg(goals_per_appearance).first()
    roles = _adjust_rate_by_group(
        roles.withColumn("rate", lit(base_rate)), ("pos",), POSITION_PRIOR, salts=64
    )
    roles = _adjust_rate_by_group(roles, ("team",), CLUB_PRIOR, salts=2)
    role_rates = materialize(roles.select(struct(*role_key).alias("role"), "rate"))
    player_rates = (
        players.withColumn("role", struct(*role_key))
        .join(role_rates, "role")
        .drop("role")
    )
    holdout = _adjust_rate_by_group(
        player_rates, PERSON_KEY, PLAYER_PRIOR, salts=2
    ).where("held_out")
    appearances = col("appearances")
    return checkpoint(holdout).withColumns(
        {
            "predicted_goals": appearances * col("rate"),
            "baseline": appearances * base_rate,
        }
    )


def evaluate_player_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the root mean squared error of the forecasts and of the constant-rate baseline."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(col(prediction_col) - col("goals"), 2)))

    return forecasts.agg(
        lit("root_mean_squared_error").alias("measure"),
        count("*").alias("held_out_rows"),
        rmse("predicted_goals").alias("model_error"),
        rmse("baseline").alias("baseline_error"),
    )
