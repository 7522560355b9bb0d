"""Join model rows to the natural keys that identify them in scraped data.

A row with a broken foreign key chain has no natural key, so loads neither match nor update it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchledger.plans.scraped import MATCH_KEY, PLAYER_KEY, SQUAD_KEY
from pitchledger.sources.model import Model


def get_team_names(model: Model, prefix: str = "") -> DataFrame:
    """Return ``team_id`` and ``team``, with ``prefix`` prepended to both column names."""
    return model.teams.select(
        col("team_id").alias(f"{prefix}team_id"), col("team").alias(f"{prefix}team")
    )


def get_teams_with_natural_key(model: Model) -> DataFrame:
    """Return teams with their ``league`` and ``season``."""
    leagues = model.competitions.withColumnRenamed("competition", "league")
    return model.teams.join(leagues, "competition_id").join(model.seasons, "season_id")


def keyed_players(model: Model, teams: DataFrame) -> DataFrame:
    """Return the players of the given keyed teams, with their team's natural key."""
    return model.players.join(teams.select("team_id", *SQUAD_KEY), "team_id")


def keyed_player_stats(model: Model, teams: DataFrame) -> DataFrame:
    """Return the player stats of the given keyed teams, with each player's natural key."""
    players = keyed_players(model, teams).select("player_id", *PLAYER_KEY)
    return model.player_stats.join(players, "player_id")


def keyed_matches(model: Model, teams: DataFrame) -> DataFrame:
    """Return the given keyed teams' home matches, with the home team's key and away team's name."""
    home = teams.select(
        col("team_id").alias("home_team_id"),
        "league",
        "season",
        col("team").alias("home_team"),
    )
    away = get_team_names(model, "away_")
    return model.football_matches.join(home, "home_team_id").join(away, "away_team_id")


def keyed_results(model: Model, teams: DataFrame) -> DataFrame:
    """Return the results of ``keyed_matches``, with the match's natural key and the team name."""
    matches = keyed_matches(model, teams).select("match_id", *MATCH_KEY)
    return model.match_results.join(matches, "match_id").join(
        get_team_names(model), "team_id"
    )
