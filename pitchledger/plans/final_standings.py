"""Projected final league standings, from Monte Carlo simulation of the remaining matches.

Spark aggregates team statistics and splits each league season's runs into batches of bounded cost.
Each batch is simulated in one task with NumPy. Remaining matches are never materialized as rows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    try_divide,
    when,
    xxhash64,
)

from pitchledger.functions.scoring import POINTS_PER_WIN, match_points, sum_measures
from pitchledger.operators.skew import repartition_by_hash, salted_join
from pitchledger.plans.played import to_team_appearances, get_played_matches
from pitchledger.plans.standings import COMPETITION_SEASON_KEY
from pitchledger.runtime import materialize
from pitchledger.sources.model import Model

# With this many runs, the standard error of an estimated probability is at most 0.005.
RUNS = 10_000
MATCHES_PER_PORTION = 4_000_000
# Team strengths are smoothed with a prior of this many matches at the league's mean score.
PRIOR_MATCHES = 5
ESTIMATES = ("expected_points", "expected_place", "p_first", "p_last")
_FACTS = (*COMPETITION_SEASON_KEY, "team", "played", "points", "remaining")


def get_league_matches(model: Model) -> DataFrame:
    """Return matches played in the home team's own competition, clamping negative goals to 0."""
    home_teams = model.teams.select(
        col("team_id").alias("home_team_id"), "competition_id"
    )
    matches = get_played_matches(model).join(
        home_teams, home_teams.columns, "left_semi"
    )
    return matches.withColumns(
        {name: greatest(name, lit(0)) for name in ("home_goals", "away_goals")}
    )


def _teams(played_matches: DataFrame) -> DataFrame:
    """Compute each team's current totals and strengths, with its league's size and mean scores."""
    is_home = col("side") == "home"
    opponent = col("opponent")
    team_stats = materialize(
        to_team_appearances(played_matches)
        .groupBy(*COMPETITION_SEASON_KEY, "team")
        .agg(
            count("*").alias("played"),
            F.sum(match_points(col("goals_for"), col("goals_against"))).alias("points"),
            *sum_measures("goals_for", "goals_against", "home_goals", "away_goals"),
            collect_set(when(is_home, opponent)).alias("hosted"),
            size(collect_set(when(~is_home, opponent))).alias("visited"),
        )
    )
    league_stats = team_stats.groupBy(*COMPETITION_SEASON_KEY).agg(
        count("*").alias("teams"),
        (F.sum("home_goals") / F.sum("played")).alias("home_mean"),
        (F.sum("away_goals") / F.sum("played")).alias("away_mean"),
    )

    def estimate_strength(goals_col: str) -> Column:
        normalized_goals = try_divide(
            goals_col, (col("home_mean") + col("away_mean")) / 2
        )
        rate = (normalized_goals + PRIOR_MATCHES) / (col("played") + PRIOR_MATCHES)
        return coalesce(rate, lit(1.0))

    return salted_join(
        team_stats, league_stats, COMPETITION_SEASON_KEY, ["team"]
    ).withColumns(
        {
            "remaining": 2 * (col("teams") - 1) - size("hosted") - col("visited"),
            "attack": estimate_strength("goals_for"),
            "defence": estimate_strength("goals_against"),
        }
    )


def _simulate_final_totals(
    league: pa.Table, runs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Simulate final points, goals scored and goals conceded, each with shape (teams, runs)."""
    points, scored, conceded = (
        np.repeat(league[name].to_numpy()[:, None], runs, axis=1)
        for name in ("points", "goals_for", "goals_against")
    )
    attack = league["attack"].to_numpy()
    defence = league["defence"].to_numpy()
    home_mean, away_mean, seed = (
        league[name][0].as_py() for name in ("home_mean", "away_mean", "seed")
    )
    poisson = np.random.default_rng(abs(seed)).poisson
    for host, hosted in enumerate(league["hosted"]):
        already_hosted = pc.is_in(league["team"], hosted.values).to_numpy()
        visitors = np.setdiff1d(np.flatnonzero(~already_hosted), host)
        home = poisson(
            home_mean * attack[host] * defence[visitors, None], (len(visitors), runs)
        )
        away = poisson(
            away_mean * attack[visitors, None] * defence[host], (len(visitors), runs)
        )
        points[host] += (POINTS_PER_WIN * (home > away) + (home == away)).sum(axis=0)
        scored[host] += home.sum(axis=0)
        conceded[host] += away.sum(axis=0)
        points[visitors] += POINTS_PER_WIN * (home < away) + (home == away)
        scored[visitors] += away
        conceded[visitors] += home
    return points, scored, conceded


def _simulate_batch(league: pa.Table) -> pa.Table:
    """Simulate one batch of runs and return per-team sums, to be averaged into ``ESTIMATES``."""
    league = league.sort_by("team")
    points, scored, conceded = _simulate_final_totals(league, league["runs"][0].as_py())
    # The sort is stable, so ties are broken by team name.
    ranks = (
        np.lexsort((-scored, conceded - scored, -points), axis=0).argsort(axis=0) + 1
    )
    outcomes = (points, ranks, ranks == 1, ranks == len(league))
    sums = league.select(_FACTS)
    for name, outcome in zip(ESTIMATES, outcomes, strict=True):
        sums = sums.append_column(name, pa.array(outcome.sum(axis=1)))
    return sums


def project_final_standings(played_matches: DataFrame, runs: int = RUNS) -> DataFrame:
    """Return current totals, ``remaining`` matches and ``ESTIMATES`` per league season and team.

    Assumes a double round-robin, in which each team hosts every other team once. A team's goals are
    Poisson-distributed, with a mean of its attack times the opponent's defence times the league's
    home or away mean. Seeds depend only on the league, season and batch, so a retried task gives
    the same result.
    """
    num_batches = least(ceil(col("teams") ** 2 * runs / MATCHES_PER_PORTION), lit(runs))
    batched = _teams(played_matches).withColumn(
        "portion", explode(sequence(lit(0), num_batches - 1))
    )
    batched = batched.withColumns(
        {
            "runs": floor((runs + col("portion")) / num_batches),
            "seed": xxhash64(*COMPETITION_SEASON_KEY, "portion"),
        }
    )
    schema = batched.select(
        *_FACTS, *(col("runs").alias(name) for name in ESTIMATES)
    ).schema
    batch_key = (*COMPETITION_SEASON_KEY, "portion")
    sums = (
        repartition_by_hash(batched, *batch_key)
        .groupBy(*batch_key)
        .applyInArrow(_simulate_batch, schema)
    )
    return sums.groupBy(*_FACTS).agg(
        *((F.sum(name) / runs).alias(name) for name in ESTIMATES)
    )
