"""Test projected league standings against exact expected values."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from pitchledger.jobs import modelling
from pitchledger.jobs.shared_sql import PLAYED
from pitchledger.plans import final_standings
from tests.support import assert_rows

MATCHES_SCHEMA = (
    "competition_id long, season_id long, home_team string, away_team string, home_goals int, "
    "away_goals int"
)


def poisson(mean, most=30):
    return np.array(
        [math.exp(-mean) * mean**goals / math.factorial(goals) for goals in range(most)]
    )


def lines(matches):
    """Return each team's points, goal difference, goals scored and matches played."""
    table = defaultdict(lambda: np.zeros(4, int))
    for home, away, *score in matches:
        for team, (scored, conceded) in ((home, score), (away, score[::-1])):
            table[team] += (
                3 * (scored > conceded) + (scored == conceded),
                scored - conceded,
                scored,
                1,
            )
    return table


def get_remaining_fixtures(matches):
    """Map each unplayed (home, away) pair to its expected home and away goals."""
    table = lines(matches)
    venue_means = np.mean([match[2:] for match in matches], axis=0)

    def estimate_strength(team, use_conceded):
        _, goal_difference, scored, played = table[team]
        goals = scored - goal_difference * use_conceded
        return (
            (goals / venue_means.mean() + 5) / (played + 5) if venue_means.any() else 1
        )

    pairs = {pair for pair in product(table, table) if pair[0] != pair[1]}
    return {
        (home, away): venue_means
        * [
            estimate_strength(home, 0) * estimate_strength(away, 1),
            estimate_strength(away, 0) * estimate_strength(home, 1),
        ]
        for home, away in pairs - {match[:2] for match in matches}
    }


def project_standings(spark, matches):
    played_df = spark.createDataFrame(
        [(1, 1, *match) for match in matches], MATCHES_SCHEMA
    )
    return final_standings.project_final_standings(played_df).drop(
        "competition_id", "season_id"
    )


@pytest.mark.parametrize("matches_per_portion", [10**9, 13_000])
def test_projection_matches_exact_expectation_with_one_fixture_left(
    spark, monkeypatch, matches_per_portion
):
    monkeypatch.setattr(final_standings, "MATCHES_PER_PORTION", matches_per_portion)
    matches = [
        ("A", "B", 1, 1),
        ("B", "A", 0, 0),
        ("A", "C", 2, 1),
        ("C", "A", 2, 1),
        ("B", "C", 1, 0),
    ]
    ((pair, means),) = get_remaining_fixtures(matches).items()
    expected = defaultdict(lambda: np.zeros(4))
    for score, probability in np.ndenumerate(np.outer(*map(poisson, means))):
        table = lines([*matches, (*pair, *score)])
        for rank, team in enumerate(
            sorted(table, key=lambda name: (*-table[name][:3], name)), 1
        ):
            expected[team] += probability * np.array(
                [table[team][0], rank, rank == 1, rank == 3]
            )
    for row in project_standings(spark, matches).collect():
        assert row[4:6] == pytest.approx(expected[row.team][:2], abs=0.06)
        assert row[6:] == pytest.approx(expected[row.team][2:], abs=0.02)


def test_completed_season_is_exact_and_breaks_ties_by_name(spark):
    standings_df = project_standings(spark, [("b", "B", 0, 0), ("B", "b", 0, 0)])
    assert_rows(
        standings_df,
        [("B", 2, 2, 0, 2.0, 1.0, 1.0, 0.0), ("b", 2, 2, 0, 2.0, 2.0, 0.0, 1.0)],
    )


def test_projected_points_are_close_to_exact_for_every_league(spark, data_dir, duck):
    leagues = duck.sql(f"""
        WITH {PLAYED}
        SELECT played.competition_id, played.season_id,
               list((home_team, away_team, greatest(home_goals, 0), greatest(away_goals, 0)))
        FROM played JOIN football_matches stored USING (match_id)
        JOIN teams ON teams.team_id = stored.home_team_id
        WHERE teams.competition_id = played.competition_id
        GROUP BY ALL
    """).fetchall()
    actual = {
        row[:3]: row
        for row in modelling.project_final_standings(spark, data_dir).collect()
    }
    for *league_key, matches in leagues:
        table, remaining_fixtures = lines(matches), get_remaining_fixtures(matches)
        expected = {team: stats[0] for team, stats in table.items()}
        for (home, away), means in remaining_fixtures.items():
            probabilities = np.outer(*map(poisson, means))
            expected[home] += 3 * np.tril(probabilities, -1).sum() + np.trace(
                probabilities
            )
            expected[away] += 3 * np.triu(probabilities, 1).sum() + np.trace(
                probabilities
            )
        rows = [actual.pop((*league_key, team)) for team in table]
        for row in rows:
            num_remaining = sum(row.team in pair for pair in remaining_fixtures)
            assert row[3:6] == (table[row.team][3], table[row.team][0], num_remaining)
            assert row.expected_points == pytest.approx(expected[row.team], abs=0.4)
        sums = [sum(column) for column in zip(*(row[7:] for row in rows))]
        assert sums == pytest.approx([len(rows) * (len(rows) + 1) / 2, 1, 1])
    assert not actual
