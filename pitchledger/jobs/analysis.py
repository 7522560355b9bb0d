"""Jobs that analyse seasons, teams, players and tactics."""

from pyspark.sql import DataFrame, SparkSession

from pitchledger.kinds import FIXTURES, PLAYER_STATS
from pitchledger.plans import form, sketches, squads, standings, tactics
from pitchledger.plans.played import get_matches_with_team_names, get_played_matches
from pitchledger.plans.scraped import get_latest_players, get_latest_views
from pitchledger.sources.model_store import read_model
from pitchledger.sources.tables import read_raw


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams per competition and season, keeping cup results out of league tables."""
    return standings.compute_season_standings(read_model(spark, data_dir))


def season_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten scorers per competition and season."""
    return standings.get_season_top_scorers(read_model(spark, data_dir))


def standings_by_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each competition's cumulative standings as of every match date.

    A team is included from its first match onward, even on dates when it does not play.
    """
    return standings.compute_standings_by_matchday(
        get_played_matches(read_model(spark, data_dir))
    )


def home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's home, away and neutral-venue record per season."""
    return standings.compute_home_away_splits(
        get_played_matches(read_model(spark, data_dir))
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate head-to-head results for each pair of teams that have played each other."""
    return standings.compute_head_to_head(
        get_played_matches(read_model(spark, data_dir))
    )


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's longest winning, unbeaten and losing streaks and its recent form.

    Streaks span competitions and seasons. ``form`` is the last five results, oldest first.
    """
    return form.compute_team_streaks(get_played_matches(read_model(spark, data_dir)))


def prematch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build form and rest-day features for both teams in each match, as of the previous day.

    Form covers the last five played matches. No data leaks from the match date or later.
    """
    model = read_model(spark, data_dir)
    return form.build_prematch_features(
        get_matches_with_team_names(model), get_played_matches(model)
    )


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's seasons, clubs, moves and career totals.

    Players are keyed by name and nationality. A move is counted for each club the player was not
    at in their previous season.
    """
    return squads.summarize_player_careers(read_model(spark, data_dir))


def per_ninety_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's top ten players by goals and assists per 90 minutes.

    Only players with at least 450 minutes played qualify.
    """
    return squads.get_per_ninety_leaders(
        get_latest_players(read_raw(spark, data_dir, PLAYER_STATS))
    )


def squad_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each squad's age, rotation and top scorer's share of goals."""
    return squads.build_squad_profiles(
        get_latest_players(read_raw(spark, data_dir, PLAYER_STATS))
    )


def expected_goals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's actual goals and points with its expected goals (xG) and points.

    Expected points model each team's goals as Poisson-distributed with its xG as the mean.
    """
    return tactics.build_expected_goals_table(
        get_latest_views(read_raw(spark, data_dir, FIXTURES))
    )


def formation_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results, goals and possession by formation and opponent formation."""
    return tactics.compute_formation_matchups(
        get_latest_views(read_raw(spark, data_dir, FIXTURES))
    )


def referee_home_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the home win rate under each referee with the league-wide rate."""
    return tactics.compute_referee_home_bias(
        get_latest_views(read_raw(spark, data_dir, FIXTURES))
    )


def shootout_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's penalty shoot-outs played and won, and the penalties scored."""
    return tactics.compute_shootout_records(read_raw(spark, data_dir, FIXTURES))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player counts per nationality, by season and overall."""
    return sketches.distinct_players(
        squads.get_player_seasons(read_model(spark, data_dir))
    )


def approx_attendance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of attendance per competition and season."""
    return sketches.compute_attendance_quantiles(
        get_latest_views(read_raw(spark, data_dir, FIXTURES))
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent clubs, opponents, competitions and formations in the feed.

    The frequency threshold is about 0.75% of all rows. These hot keys cause skew in other jobs.
    """
    return sketches.find_frequent_values(read_raw(spark, data_dir, FIXTURES))
