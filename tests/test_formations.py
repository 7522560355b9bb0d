"""Test formation recommendations against hand-computed results and held-out matches."""

from datetime import date, timedelta

import pytest

from pitchledger.jobs import modelling
from pitchledger.jobs.shared_sql import FIXTURE_ROWS
from pitchledger.plans import formations
from tests.support import assert_rows, physical_plan, sql_connection, read_stored_rows

MATCH_VIEWS_SCHEMA = (
    "match_date date, team string, opponent string, gf int, ga int, formation string, opp_formation"
    " string"
)
START = date(2030, 1, 1)


def test_recommendation_depends_on_next_opponent(spark):
    """Three teams share a history: 4-3-3 beats only Wall, the more frequent 3-5-2 only Wing."""
    history = [
        *[("Wall", 2, 0, "4-3-3", "5-4-1"), ("Wing", 0, 2, "4-3-3", "4-2-4")] * 10,
        *[("Wall", 0, 2, "3-5-2", "5-4-1"), ("Wing", 2, 0, "3-5-2", "4-2-4")] * 10,
        ("Wing", 2, 0, "3-5-2", "4-2-4"),
    ]
    played = [
        (START + timedelta(day), team, *match)
        for team in ("Ashby", "Dorn", "Idle")
        for day, match in enumerate(history)
    ]
    next_date, later_date, cancelled_date = (
        START + timedelta(day) for day in (50, 60, -5)
    )
    unplayed = [
        (next_date, "Ashby", "Wall"),
        (later_date, "Ashby", "Wing"),
        (cancelled_date, "Dorn", "Wall"),
        (later_date, "Dorn", "Wing"),
    ]
    views_df = spark.createDataFrame(
        played + [(*match, *[None] * 4) for match in unplayed], MATCH_VIEWS_SCHEMA
    )
    recommendations = formations.advise(
        formations.get_next_fixtures(views_df), views_df
    ).collect()
    assert_rows(
        [row[:6] for row in recommendations],
        [
            ("Ashby", "Wall", next_date, "5-4-1", "4-3-3", 20),
            ("Dorn", "Wing", later_date, "4-2-4", "3-5-2", 21),
            ("Idle", None, None, None, "3-5-2", 21),
        ],
    )
    base_win_rate = (21 + 20 / 3) / (41 + 20)
    (idle_row,) = (row for row in recommendations if row.team == "Idle")
    assert idle_row[6:] == pytest.approx(
        ((11 + 20 * base_win_rate) / (21 + 20), base_win_rate)
    )


def test_formation_pairs_are_not_shuffled_or_sorted(spark):
    views_df = spark.createDataFrame(
        [(START, "Ashby", "Dorn", 1, 0, "4-3-3", "5-4-1")], MATCH_VIEWS_SCHEMA
    )
    plan = physical_plan(
        formations.advise(views_df.select("match_date", "team", "opponent"), views_df)
    )
    last_stage = plan[: plan.index("Exchange hashpartitioning")]
    assert (
        last_stage.count("Generate inline") == 2 and "SortAggregate" not in last_stage
    )


def test_recommended_formations_win_more_held_out_matches(spark, sample_dir, tmp_path):
    recommendations = modelling.recommend_reserve_formations(
        spark, sample_dir, str(tmp_path)
    ).collect()
    (report,) = read_stored_rows(tmp_path, "formation_advice_errors")
    assert report["held_out_rows"] > 1000
    assert report["model_error"] < report["baseline_error"] - 0.03
    with sql_connection(sample_dir) as duck:
        query = (
            "SELECT match_date, home_team, away_team FROM reserve_matches WHERE home_goals + "
            "away_goals IS NULL"
        )
        unplayed = {
            (day, frozenset(teams)) for day, *teams in duck.sql(query).fetchall()
        }
    upcoming = {
        (row.match_date, frozenset(row[:2])) for row in recommendations if row.opponent
    }
    assert len(upcoming) > len(recommendations) / 3 and upcoming <= unplayed


def test_recommends_one_previously_used_formation_per_team(spark, data_dir, duck):
    query = f"""
        WITH {FIXTURE_ROWS} SELECT team, formation, count(*) FROM latest_views
        WHERE gf + ga IS NOT NULL AND formation IS NOT NULL GROUP BY ALL
    """
    usage_counts = set(duck.sql(query).fetchall())
    recommendations = modelling.recommend_formations(spark, data_dir).collect()
    assert sorted(row.team for row in recommendations) == sorted(
        {team for team, *_ in usage_counts}
    )
    assert {
        (row.team, row.formation, row.times_played) for row in recommendations
    } <= usage_counts
    assert all(0 < row.win_chance < 1 for row in recommendations)
