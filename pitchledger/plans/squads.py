"""Player and squad metrics: career totals, per-90 rates and squad usage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    count_if,
    desc,
    greatest,
    isnull,
    lag,
    least,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from pitchledger.functions.scoring import sum_measures
from pitchledger.operators.ranking import top_per_key
from pitchledger.plans.reports import DEFAULT_TOP_N
from pitchledger.plans.scraped import SQUAD_KEY
from pitchledger.sources.model import Model

# Require five full matches' worth of minutes so that per-90 rates are meaningful.
MIN_REGULAR_MINUTES = 450
LINEUP_SIZE = 11
PERSON_KEY = ("player", "nationality")


def get_player_seasons(model: Model) -> DataFrame:
    """Join players to their team name and ``season``, dropping unmatched rows."""
    teams = model.teams.join(model.seasons, "season_id").select(
        "team_id", "team", "season"
    )
    return model.players.join(teams, "team_id")


def filter_regular_players(players: DataFrame) -> DataFrame:
    """Keep typed player rows with at least ``MIN_REGULAR_MINUTES`` minutes played."""
    return players.where(col("minutes_played") >= MIN_REGULAR_MINUTES)


def summarize_player_careers(model: Model) -> DataFrame:
    """Aggregate career totals and club moves per player, identified by name and nationality.

    After a player's first season, a spell at a club counts as a move unless their previous season
    at that club is also their previous season overall. This definition lets both windows run over
    season-level aggregates rather than individual player rows.
    """
    season_stats = get_player_seasons(model).join(
        model.player_stats, "player_id", "left"
    )
    measures = ("goals", "assists", "matches_played")
    club_window = Window.partitionBy(*PERSON_KEY, "team").orderBy("season")
    spells = (
        season_stats.groupBy(*PERSON_KEY, "team", "season")
        .agg(*sum_measures(*measures))
        .withColumn("last_at_club", lag("season").over(club_window))
    )
    grouped_spells = spells.groupBy(*PERSON_KEY, "season", "last_at_club").agg(
        count("*").alias("spells"),
        F.min("team").alias("first_team"),
        F.max("team").alias("last_team"),
        *sum_measures(*measures),
    )
    seasons = collect_set("season").over(Window.partitionBy(*PERSON_KEY))
    previous_season = array_max(
        F.filter("seasons", lambda season: season < col("season"))
    )
    is_move = previous_season.isNotNull() & ~previous_season.eqNullSafe(
        col("last_at_club")
    )
    return (
        grouped_spells.withColumn("seasons", seasons)
        .groupBy(*PERSON_KEY)
        .agg(
            F.max(size("seasons")).cast("long").alias("seasons"),
            F.sum(when(isnull("last_at_club"), col("spells"))).alias("clubs"),
            F.sum(when(is_move, col("spells")).otherwise(0)).alias("moves"),
            *sum_measures(*measures),
            F.min(struct("season", "first_team")).first_team.alias("first_team"),
            F.max(struct("season", "last_team")).last_team.alias("last_team"),
        )
    )


def get_per_ninety_leaders(players: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top regular players by goals plus assists per 90 in each league and season."""
    rate = 90 * (col("gls") + col("ast")) / col("minutes_played")
    player_rates = filter_regular_players(players).withColumn("influence_per_90", rate)
    order_by = [desc("influence_per_90"), "player", "team"]
    return top_per_key(player_rates, ["league", "season"], order_by, top_n).select(
        "league",
        "season",
        "place",
        "player",
        "team",
        "gls",
        "ast",
        "minutes_played",
        "influence_per_90",
    )


def build_squad_profiles(players: DataFrame) -> DataFrame:
    """Compute each squad's size, minutes-weighted age, rotation and top scorer's share of goals.

    Players are pre-aggregated by minutes played, which is bounded by the length of a season, so no
    task has to sort a whole squad, however large it is.
    """
    minutes = col("minutes_played")
    age = col("age")
    has_played = minutes > 0
    totals_by_minutes = players.groupBy(*SQUAD_KEY, "minutes_played").agg(
        count("*").alias("listed"),
        count_if(has_played).alias("used"),
        F.sum(when(has_played & (age > 0), age)).alias("ages"),
        count_if(has_played & (age > 0)).alias("with_age"),
        F.sum(when(has_played, col("gls"))).alias("goals"),
        F.max(when(has_played, col("gls"))).alias("most_goals"),
    )
    squad_window = Window.partitionBy(*SQUAD_KEY).orderBy(minutes.desc())
    higher_ranked_count = F.sum("used").over(squad_window) - col("used")
    lineup_count = greatest(
        least(col("used"), LINEUP_SIZE - higher_ranked_count), lit(0)
    )

    def minutes_weighted_ratio(numerator: str, denominator: str) -> Column:
        return try_divide(
            F.sum(col(numerator) * minutes), F.sum(col(denominator) * minutes)
        )

    return (
        totals_by_minutes.withColumn("in_line_up", lineup_count)
        .groupBy(*SQUAD_KEY)
        .agg(
            F.sum("listed").alias("squad_size"),
            F.sum("used").alias("players_used"),
            minutes_weighted_ratio("ages", "with_age").alias("weighted_age"),
            minutes_weighted_ratio("in_line_up", "used").alias("top_eleven_share"),
            try_divide(F.max("most_goals"), F.sum("goals")).alias("top_scorer_share"),
        )
    )
