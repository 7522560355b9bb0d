"""Standings per competition and season, home/away splits and head-to-head records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lead,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from pitchledger.functions.scoring import (
    DRAW,
    LOSS,
    WIN,
    match_points,
    points,
    count_outcomes,
    sum_measures,
)
from pitchledger.operators.projection import union_by_name
from pitchledger.operators.ranking import top_per_key, with_bucketed_rank
from pitchledger.operators.skew import salted_join
from pitchledger.plans.natural_keys import (
    keyed_players,
    get_teams_with_natural_key,
    get_team_names,
)
from pitchledger.plans.played import to_team_appearances
from pitchledger.plans.reports import (
    DEFAULT_TOP_N,
    STANDINGS_COLUMNS,
    STANDINGS_ORDER,
    aggregate_results,
    compute_standings_totals,
)
from pitchledger.plans.scraped import PLAYER_KEY, SQUAD_KEY
from pitchledger.runtime import checkpoint
from pitchledger.sources.model import Model
from pitchledger.sources.schemas import PLAYER_MEASURES

COMPETITION_SEASON_KEY = ("competition_id", "season_id")
RUNNING_TOTALS = ("played", *STANDINGS_ORDER)


def compute_season_standings(model: Model) -> DataFrame:
    """Rank teams per competition and season, counting each match under its own competition."""
    results = model.match_results.join(model.football_matches, "match_id")
    team_results = (
        aggregate_results(results, *COMPETITION_SEASON_KEY, "team_id")
        .join(model.seasons, "season_id")
        .join(model.competitions, "competition_id")
        .join(get_team_names(model), "team_id")
    )
    totals = checkpoint(
        compute_standings_totals(team_results, "competition", "season", "team")
    )
    ranked = with_bucketed_rank(
        totals, ["competition", "season"], STANDINGS_ORDER, "team"
    )
    return ranked.select("competition", "season", "team", "place", *STANDINGS_COLUMNS)


def compute_season_totals(model: Model) -> DataFrame:
    """Sum all player measures per league, season, team and player."""
    stats = model.player_stats.join(
        keyed_players(model, get_teams_with_natural_key(model)), "player_id"
    )
    return stats.groupBy(*PLAYER_KEY).agg(*sum_measures(*PLAYER_MEASURES))


def get_season_top_scorers(model: Model, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top scorers for each competition and season."""
    order_by = [desc("goals"), "player", "team"]
    top_scorers = top_per_key(
        compute_season_totals(model), ["league", "season"], order_by, top_n
    )
    return top_scorers.withColumnRenamed("league", "competition").select(
        "competition",
        "season",
        "place",
        "player",
        "team",
        "goals",
        "assists",
        "matches_played",
    )


def _forward_fill_totals(daily_totals: DataFrame) -> DataFrame:
    """Forward-fill each team's running totals over competition match dates until it next plays."""
    calendars = daily_totals.groupBy(*COMPETITION_SEASON_KEY).agg(
        sort_array(collect_set("match_date")).alias("dates")
    )
    team_window = Window.partitionBy(*COMPETITION_SEASON_KEY, "team").orderBy(
        "match_date"
    )
    running_totals = daily_totals.withColumns(
        {
            **{name: F.sum(name).over(team_window) for name in RUNNING_TOTALS},
            "next_date": lead("match_date").over(team_window),
        }
    )
    start = array_position("dates", col("match_date"))
    end = coalesce(array_position("dates", col("next_date")), size("dates") + 1)
    return salted_join(
        running_totals, calendars, COMPETITION_SEASON_KEY, ["team"]
    ).select(
        *COMPETITION_SEASON_KEY,
        explode(F.slice("dates", start, end - start)).alias("match_date"),
        "team",
        *RUNNING_TOTALS,
    )


def compute_standings_by_matchday(played_matches: DataFrame) -> DataFrame:
    """Compute each competition's standings after each of its match dates.

    A window partition holds one team's dates or one rank bucket of a date's standings, never a
    whole competition.
    """
    scored = col("goals_for")
    conceded = col("goals_against")
    daily_totals = checkpoint(
        to_team_appearances(played_matches)
        .groupBy(*COMPETITION_SEASON_KEY, "team", "match_date")
        .agg(
            count("*").alias("played"),
            F.sum(match_points(scored, conceded)).alias("points"),
            F.sum(scored - conceded).alias("goal_diff"),
            F.sum(scored).alias("goals_for"),
        )
    )
    matchday_key = (*COMPETITION_SEASON_KEY, "match_date")
    ranked = with_bucketed_rank(
        checkpoint(_forward_fill_totals(daily_totals)),
        matchday_key,
        STANDINGS_ORDER,
        "team",
    )
    return ranked.select(*matchday_key, "team", "place", *RUNNING_TOTALS)


def compute_home_away_splits(played_matches: DataFrame) -> DataFrame:
    """Aggregate each team's season results by venue: home, away or neutral."""
    venue = when(col("neutral"), "neutral").otherwise(col("side")).alias("side")
    return (
        to_team_appearances(played_matches)
        .groupBy("season_id", "team", venue)
        .agg(
            count("*").alias("played"),
            *count_outcomes("goals_for", "goals_against"),
            *sum_measures("goals_for", "goals_against"),
        )
        .withColumn(
            "points_per_match", points(col("wins"), col("draws")) / col("played")
        )
    )


def compute_head_to_head(played_matches: DataFrame) -> DataFrame:
    """Aggregate results per pair of opponents, where ``team_a`` is the name that sorts first."""
    goal_diff = col("goals_for") - col("goals_against")
    winner = when(goal_diff > 0, col("team")).when(goal_diff < 0, col("opponent"))
    return (
        to_team_appearances(played_matches)
        .where(col("team") < col("opponent"))
        .groupBy(col("team").alias("team_a"), col("opponent").alias("team_b"))
        .agg(
            count("*").alias("meetings"),
            *count_outcomes(
                "goals_for", "goals_against", ("a_wins", "draws", "b_wins")
            ),
            F.sum("goals_for").alias("a_goals"),
            F.sum("goals_against").alias("b_goals"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
            max_by(winner, struct("match_date", "match_id")).alias("last_winner"),
        )
    )


def summarize_teams(model: Model) -> DataFrame:
    """Aggregate player counts, player stats, match counts and results for each team."""
    one = lit(1)
    stats = model.player_stats.join(
        model.players.select("player_id", "team_id"), "player_id"
    )
    facts = union_by_name(
        [
            model.players.select("team_id", one.alias("players")),
            stats.select(
                "team_id",
                col("goals").alias("player_goals"),
                col("assists").alias("player_assists"),
                col("matches_played").alias("appearances"),
                "yellows",
                "reds",
            ),
            *(
                model.football_matches.select(
                    col(f"{side}_team_id").alias("team_id"),
                    one.alias(f"{side}_matches"),
                )
                for side in ("home", "away")
            ),
            model.match_results.select(
                "team_id",
                when(col("outcome") == WIN, one).alias("wins"),
                when(col("outcome") == DRAW, one).alias("draws"),
                when(col("outcome") == LOSS, one).alias("losses"),
                "goals_for",
                "goals_against",
            ),
        ]
    )
    measures = facts.drop("team_id").columns
    totals = facts.groupBy("team_id").agg(*sum_measures(*measures))
    return (
        get_teams_with_natural_key(model)
        .join(totals, "team_id", "left")
        .select(*SQUAD_KEY, *measures)
        .fillna(0)
    )
