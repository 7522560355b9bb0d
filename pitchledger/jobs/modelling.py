"""Jobs for team ratings, match and player forecasts, and player similarity."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchledger.kinds import FIXTURES, PLAYER_STATS
from pitchledger.plans import (
    elo,
    final_standings,
    formations,
    match_forecasts,
    player_forecasts,
    ratings,
    scouting,
)
from pitchledger.plans.match_forecasts import DEFAULT_CUTOFF, MATCH_COLUMNS
from pitchledger.plans.played import get_matches_with_team_names, get_played_matches
from pitchledger.plans.scraped import get_latest_players, get_latest_views
from pitchledger.runtime import materialize, resolve_run_folder
from pitchledger.sources.model_store import read_model
from pitchledger.sources.tables import read_raw, read_table, table_path, write_table

log = logging.getLogger(__name__)


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly Elo ratings for each team from its competitive matches.

    Teams start at 1500, and ratings are updated at the end of each month.
    """
    return elo.compute_elo_ratings(
        elo.get_competitive_matches(read_model(spark, data_dir))
    )


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratings per team and season, adjusted for strength of schedule."""
    return ratings.compute_schedule_adjusted_ratings(
        get_played_matches(read_model(spark, data_dir))
    )


def connected_team_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the match graph's connected components; ratings are only comparable within one."""
    return ratings.find_team_pools(read_model(spark, data_dir))


def _report_metrics(metrics_df: DataFrame, name: str, out_dir: str | None) -> None:
    """Write and log the metrics row comparing a model with its baseline on held-out data."""
    path = table_path(
        resolve_run_folder(metrics_df.sparkSession, "forecast", out_dir),
        f"{name}_errors",
    )
    log.info("%s: %s", name, write_table(metrics_df, path).first().asDict())


def _build_goal_forecasts(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    model = read_model(spark, data_dir)
    return match_forecasts.forecast_goals(
        get_matches_with_team_names(model), get_played_matches(model), cutoff
    )


def predict_match_goals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast home and away goals for matches on or after ``cutoff``, training on earlier ones.

    Also writes and logs the held-out error of the model and of a constant baseline.
    """
    forecasts_df = _build_goal_forecasts(spark, data_dir, cutoff)
    _report_metrics(
        match_forecasts.evaluate_goal_forecasts(forecasts_df), "match_goals", out_dir
    )
    return forecasts_df.where("held_out").select(
        *MATCH_COLUMNS, "expected_home_goals", "expected_away_goals"
    )


def predict_match_outcome(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict home win, draw and away win probabilities for matches on or after ``cutoff``.

    Probabilities are derived from the goal forecasts. Also writes and logs their log loss and that
    of a baseline using the outcome frequencies of earlier matches.
    """
    forecasts_df = match_forecasts.with_outcome_probabilities(
        _build_goal_forecasts(spark, data_dir, cutoff)
    )
    _report_metrics(
        match_forecasts.evaluate_outcome_forecasts(forecasts_df),
        "match_outcome",
        out_dir,
    )
    return forecasts_df.where("held_out").select(
        *MATCH_COLUMNS, "p_home", "p_draw", "p_away", "predicted"
    )


def forecast_calibration(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compare predicted outcome probabilities with observed frequencies on held-out matches."""
    forecasts_df = match_forecasts.with_outcome_probabilities(
        _build_goal_forecasts(spark, data_dir, cutoff)
    )
    return match_forecasts.compute_calibration(forecasts_df)


def project_final_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project final standings: expected points and position, first and last place probabilities.

    Assumes each league is a double round-robin. Remaining matches are simulated 10,000 times.
    """
    matches_df = final_standings.get_league_matches(read_model(spark, data_dir))
    return final_standings.project_final_standings(matches_df)


def predict_player_goals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each player's goals given their appearances, based on earlier seasons.

    Also writes and logs the error of the model and of a global scoring rate baseline.
    """
    forecasts_df = player_forecasts.forecast_player_goals(read_model(spark, data_dir))
    _report_metrics(
        player_forecasts.evaluate_player_forecasts(forecasts_df),
        "player_goals",
        out_dir,
    )
    return forecasts_df.select(
        "player_id", "player", "team", "matches_played", "goals", "predicted_goals"
    )


def _build_player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return scouting.build_player_profiles(
        get_latest_players(read_raw(spark, data_dir, PLAYER_STATS))
    )


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each regular player's five nearest player seasons by goals, assists and cards per 90.

    The search is approximate: under 1% of returned neighbours are farther than one it missed.
    """
    return scouting.find_similar_players(_build_player_profiles(spark, data_dir))


def cluster_player_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group regular players into six clusters, and write each cluster's centre and size."""
    clustered_df = scouting.cluster_profiles(_build_player_profiles(spark, data_dir))
    path = table_path(resolve_run_folder(spark, "profiles", out_dir), "cluster_centres")
    write_table(scouting.compute_cluster_centres(clustered_df), path)
    return clustered_df


def _build_recommendations(views_df: DataFrame, out_dir: str | None) -> DataFrame:
    views_df = materialize(views_df.select(*formations.VIEW_COLUMNS))
    _report_metrics(
        formations.evaluate_recommendations(views_df), "formation_advice", out_dir
    )
    return formations.advise(formations.get_next_fixtures(views_df), views_df)


def recommend_formations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend the best of each team's formations against its next opponent.

    A team with no upcoming fixture gets a null ``opponent`` and its best overall formation.
    Also writes and logs evaluation metrics on a holdout of the latest matches.
    """
    return _build_recommendations(
        get_latest_views(read_raw(spark, data_dir, FIXTURES)), out_dir
    )


def recommend_reserve_formations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend formations for reserve teams, based on reserve matches."""
    return _build_recommendations(
        formations.build_match_views(read_table(spark, data_dir, "reserve_matches")),
        out_dir,
    )
