"""Formation recommendations for upcoming fixtures, and their evaluation on a holdout set.

The plans here operate on views. A view is a match from one team's perspective, with ``match_date``,
``team``, ``opponent``, ``gf``, ``ga``, ``formation`` and ``opp_formation``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    inline_outer,
    isnotnull,
    lit,
    min_by,
    percentile_approx,
    struct,
    when,
)

from pitchledger.operators.ranking import first_per_key, last_per_key
from pitchledger.operators.skew import salted_join, get_shuffle_partitions
from pitchledger.plans.played import to_team_appearances
from pitchledger.plans.scraped import VIEW_KEY, has_score
from pitchledger.runtime import materialize

VIEW_COLUMNS = (*VIEW_KEY, "gf", "ga", "formation", "opp_formation")
# Smoothing strength: the match count at which the observed win rate and its prior weigh equally.
PRIOR_MATCHES = 20
PRIOR_WIN_RATE = 1 / 3
HOLDOUT_FRACTION = 0.2
# Each fixture explodes into one row per combination of the two teams' formations.
FIXTURES_PER_TASK = 50_000


def build_match_views(matches: DataFrame) -> DataFrame:
    """Return home and away views of each match's latest row in a table like ``reserve_matches``."""
    appearances = to_team_appearances(
        last_per_key(matches, ["match_date", "home_team", "away_team"], ["match_id"])
    )
    is_home = col("side") == "home"
    home = col("home_formation")
    away = col("away_formation")
    formations = when(is_home, home).otherwise(away), when(is_home, away).otherwise(
        home
    )
    return appearances.select(
        *VIEW_KEY, "goals_for", "goals_against", *formations
    ).toDF(*VIEW_COLUMNS)


def get_next_fixtures(views: DataFrame) -> DataFrame:
    """Return each team's first fixture after its last result, or a null date and opponent."""
    last_results = (
        views.where(has_score()).groupBy("team").agg(F.max("match_date").alias("last"))
    )
    unplayed = salted_join(
        views.where(~has_score()), last_results, ["team"], ["match_date"]
    )
    upcoming = unplayed.where(col("match_date") > col("last"))
    next_fixtures = first_per_key(
        upcoming, ["team"], ["match_date", "opponent"]
    ).select(*VIEW_KEY)
    return last_results.join(next_fixtures, "team", "left").select(*VIEW_KEY)


def _compute_smoothed_win_rates(
    results: DataFrame, group_col: str, subgroup_col: str
) -> DataFrame:
    """Compute each subgroup's ``win_rate``, smoothed towards its group's ``base_rate``."""

    def smooth_rate(prior: Column | float) -> Column:
        return (col("wins") + PRIOR_MATCHES * prior) / (col("played") + PRIOR_MATCHES)

    counts = [count("*").alias("played"), count_if(col("gf") > col("ga")).alias("wins")]
    base_rates = (
        results.groupBy(group_col)
        .agg(*counts)
        .select(group_col, smooth_rate(PRIOR_WIN_RATE).alias("base_rate"))
    )
    rates = salted_join(
        results.groupBy(group_col, subgroup_col).agg(*counts),
        base_rates,
        [group_col],
        [subgroup_col],
    )
    return rates.withColumn("win_rate", smooth_rate(col("base_rate")))


def _odds(rate_col: str) -> Column:
    return col(rate_col) / (1 - col(rate_col))


def _build_formation_pairs(
    fixtures: DataFrame, results: DataFrame, views: DataFrame
) -> DataFrame:
    """Return one row per fixture, team formation and opponent formation, with its ``seen`` count.

    Both teams' formations are shuffled as arrays and only exploded in the task that scores them.
    """
    formation_stats = struct("formation", "played", "base_rate", "win_rate")
    rates_by_team = _compute_smoothed_win_rates(results, "team", "formation").groupBy(
        "team"
    )
    opponent_formations = (
        views.where(isnotnull("opp_formation"))
        .groupBy("opponent", "opp_formation")
        .agg(count("*").alias("seen"))
        .groupBy("opponent")
        .agg(
            collect_list(struct("opp_formation", "seen")).alias("sightings"),
            min_by("opp_formation", struct(-col("seen"), "opp_formation")).alias(
                "commonest"
            ),
        )
    )
    fixtures = materialize(fixtures)
    num_partitions = max(
        get_shuffle_partitions(fixtures), fixtures.count() // FIXTURES_PER_TASK
    )
    return (
        fixtures.join(opponent_formations, "opponent", "left")
        .join(rates_by_team.agg(collect_list(formation_stats).alias("records")), "team")
        .repartition(num_partitions, *VIEW_KEY)
        .select(*VIEW_KEY, "commonest", "sightings", inline("records"))
        .select("*", inline_outer("sightings"))
    )


def advise(fixtures: DataFrame, views: DataFrame) -> DataFrame:
    """Recommend the formation most likely to win each fixture, among those the team has used.

    The odds start from the team's own win rate in a formation and are scaled by how that formation
    performs, across all teams, against the opponent's. ``win_chance`` is the resulting probability
    averaged over the opponent's observed formations, weighted by frequency; ``opp_formation`` is
    the most frequent one. For an unknown opponent, only the team's own win rates are used.
    """
    results = views.where(has_score() & isnotnull("formation"))
    odds_ratios = _compute_smoothed_win_rates(
        results, "formation", "opp_formation"
    ).select(
        "formation",
        "opp_formation",
        (_odds("win_rate") / _odds("base_rate")).alias("edge"),
    )
    odds = _odds("win_rate") * coalesce("edge", lit(1.0))
    weight = coalesce("seen", lit(1))
    candidates = (
        _build_formation_pairs(fixtures, results, views)
        .join(materialize(odds_ratios), ["formation", "opp_formation"], "left")
        .groupBy(*VIEW_KEY, "commonest", "formation", "played", "base_rate")
        .agg(
            # Round so that floating-point summation order cannot break ties.
            F.round(F.sum(weight * odds / (1 + odds)) / F.sum(weight), 12).alias(
                "win_chance"
            ),
        )
    )
    return first_per_key(
        candidates, VIEW_KEY, [desc("win_chance"), "formation"]
    ).select(
        "team",
        "opponent",
        "match_date",
        col("commonest").alias("opp_formation"),
        "formation",
        col("played").alias("times_played"),
        "win_chance",
        col("base_rate").alias("usual_win_rate"),
    )


def evaluate_recommendations(views: DataFrame) -> DataFrame:
    """Compare the holdout non-win rate of the recommended formations with the overall rate.

    The latest 20% of results are held out, and their recommendations use only earlier dates.
    ``model_error`` covers teams that used the recommended formation; ``baseline_error`` covers all.
    """
    results = views.where(has_score() & isnotnull("formation"))
    (cutoff,) = results.agg(
        percentile_approx("match_date", 1 - HOLDOUT_FRACTION)
    ).first()
    holdout = results.where(col("match_date") >= cutoff)
    recommendations = advise(
        holdout.select(*VIEW_KEY), views.where(col("match_date") < cutoff)
    )
    not_won = (col("gf") <= col("ga")).cast("int")
    comparison = holdout.join(
        recommendations.select(*VIEW_KEY, col("formation").alias("advised")),
        list(VIEW_KEY),
    )
    return comparison.agg(
        lit("share_not_won").alias("measure"),
        count("*").alias("held_out_rows"),
        avg(when(col("formation") == col("advised"), not_won)).alias("model_error"),
        avg(not_won).alias("baseline_error"),
    )
