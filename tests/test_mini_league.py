"""Test analysis jobs on a synthetic five-match league against hand-computed results."""

from datetime import date

import pytest

from pitchledger.jobs import analysis, loading
from tests import mini_league
from tests.support import assert_rows, write_tables

NORTHBY = "Northby Town"
POLDER = "Polder FC"
ANN = "St. Ann's"
VALLEE = "Vallée City"


@pytest.fixture(scope="module")
def model_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("mini")
    data_dir = write_tables(base_dir / "data", raw_fixtures=mini_league.raw_fixtures())
    loading.build_model(spark, data_dir, f"{base_dir}/model")
    return f"{base_dir}/model"


def test_head_to_head(spark, model_dir):
    actual_df = analysis.head_to_head(spark, model_dir).drop("first_date", "last_date")
    assert_rows(
        actual_df,
        [
            (NORTHBY, ANN, 1, 1, 0, 0, 2, 0, NORTHBY),
            (NORTHBY, VALLEE, 2, 0, 2, 0, 2, 2, None),
            (POLDER, ANN, 1, 1, 0, 0, 2, 0, POLDER),
            (ANN, VALLEE, 1, 1, 0, 0, 3, 1, ANN),
        ],
    )


def test_streaks(spark, model_dir):
    assert_rows(
        analysis.team_streaks(spark, model_dir),
        [
            (NORTHBY, 3, 1, 3, 0, "WDD"),
            (POLDER, 1, 1, 1, 0, "W"),
            (ANN, 3, 1, 1, 1, "LWL"),
            (VALLEE, 3, 0, 1, 1, "DLD"),
        ],
    )


def test_standings_carry_forward_team_without_match_on_last_matchday(spark, model_dir):
    standings_df = analysis.standings_by_matchday(spark, model_dir).where(
        "match_date = '2030-08-24'"
    )
    actual_df = standings_df.drop("competition_id", "season_id", "match_date")
    assert_rows(
        actual_df,
        [(NORTHBY, 1, 2, 4, 2, 3), (ANN, 2, 2, 3, 0, 3), (VALLEE, 3, 2, 1, -2, 2)],
    )


def test_home_away_splits(spark, model_dir):
    splits_df = analysis.home_away_splits(spark, model_dir)
    actual_df = splits_df.where(splits_df.team == VALLEE).select(
        "side", "goals_for", "goals_against", "points_per_match"
    )
    assert_rows(
        actual_df, [("home", 1, 1, 1.0), ("away", 1, 3, 0.0), ("neutral", 1, 1, 1.0)]
    )


def test_prematch_features(spark, model_dir):
    features_df = analysis.prematch_features(spark, model_dir)
    actual_df = features_df.where(features_df.team == ANN).drop("match_id", "team")
    assert_rows(
        actual_df,
        [
            ("away", 0, 0, 0, 0, None),
            ("home", 1, 0, 0, 2, 14),
            ("away", 2, 3, 3, 3, 18),
        ],
    )
