"""Test sketches, approximate nearest neighbours and clustering against exact results."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from pitchledger.jobs import analysis, modelling
from pitchledger.jobs.shared_sql import FIXTURE_ROWS, PLAYER_ROWS, text
from pitchledger.plans.sketches import PERCENTILES, MONITORED_COLUMNS


@pytest.fixture(scope="module")
def regulars(duck):
    """Return players with at least 450 minutes and their standardised profiles, in the same order."""
    rows = duck.sql(f"""
        WITH {PLAYER_ROWS}
        SELECT file_id, line_no, league, season, team, player,
               [gls / minutes_played, ast / minutes_played, crdy / minutes_played]
        FROM latest_players WHERE minutes_played >= 450
    """).fetchall()
    rates = np.array([row[-1] for row in rows])
    return rows, (rates - rates.mean(axis=0)) / rates.std(axis=0) if rows else rates


def test_approx_distinct_players_is_close_to_exact_counts(spark, data_dir, duck):
    exact = duck.sql("""
        SELECT coalesce(season, '(All)'), nationality, count(*), count(DISTINCT player)
        FROM players JOIN teams USING (team_id) JOIN seasons USING (season_id)
        WHERE nationality IS NOT NULL GROUP BY nationality, ROLLUP (season)
    """).fetchall()
    rows = analysis.approx_distinct_players(spark, data_dir).collect()
    assert sorted(row[1:4] for row in rows) == sorted(row[:3] for row in exact)
    counts = {row[:2]: row[3] for row in exact}
    for row in rows:
        assert row.scope == ("all" if row.season == "(All)" else "season")
        assert row.distinct_players == pytest.approx(counts[row[1:3]], rel=0.05, abs=2)


def test_attendance_quantile_rank_error_is_within_one_percent(spark, data_dir, duck):
    exact = duck.sql(f"""
        WITH {FIXTURE_ROWS}
        SELECT comp, season, list(attendance ORDER BY attendance) FROM latest_views
        WHERE comp IS NOT NULL AND attendance > 0 AND lower(venue) = 'home' GROUP BY ALL
    """)
    groups = {row[:2]: row[2] for row in exact.fetchall()}
    rows = analysis.approx_attendance_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(groups[key])) for key in groups
    )
    for row in rows:
        attendances = groups[row[:2]]
        for name, quantile in PERCENTILES.items():
            assert row[name] in attendances
            assert bisect_left(attendances, row[name]) <= (quantile + 0.01) * len(
                attendances
            )
            assert bisect_right(attendances, row[name]) >= (quantile - 0.01) * len(
                attendances
            )


def test_frequent_values_include_common_and_exclude_rare_values(spark, data_dir, duck):
    [(total,)] = duck.sql("SELECT count(*) FROM raw_fixtures").fetchall()
    counts = {}
    for name in MONITORED_COLUMNS:
        values = duck.sql(
            f"SELECT {text(name)}, count(*) FROM raw_fixtures GROUP BY 1"
        ).fetchall()
        counts |= {(name, value): count for value, count in values if value is not None}
    rows = analysis.approx_frequent_values(spark, data_dir).collect()
    assert {row[:2] for row in rows} >= {
        key for key in counts if counts[key] >= total / 100
    }
    for row in rows:
        assert row.total_rows == total and counts[row[:2]] >= total / 200
        assert row.estimated_rows == pytest.approx(counts[row[:2]], abs=total / 200)


def test_similar_players_has_high_recall(spark, data_dir, regulars):
    players, profiles = regulars
    index = {player[:2]: i for i, player in enumerate(players)}
    nearest_distances = [
        np.sort(np.linalg.norm(profiles - profile, axis=1))[:6] for profile in profiles
    ]
    rows = modelling.similar_players(spark, data_dir).collect()
    pairs = [
        (index[row[:2]], index[row.other_file_id, row.other_line_no]) for row in rows
    ]
    assert len(set(pairs)) == len(rows) == 5 * len(players)
    for row, (query, neighbour) in zip(rows, pairs):
        assert query != neighbour and row.other_player == players[neighbour][5]
        assert (
            abs(row.distance - np.linalg.norm(profiles[query] - profiles[neighbour]))
            < 1e-9
        )
    hits = [
        row.distance < nearest_distances[query][5] + 1e-9
        for row, (query, _) in zip(rows, pairs)
    ]
    assert sum(hits) >= 0.99 * len(rows)


def test_clustering_has_low_inertia_and_writes_centres(
    spark, data_dir, regulars, tmp_path
):
    players, profiles = regulars
    rows = modelling.cluster_player_profiles(spark, data_dir, str(tmp_path)).collect()
    centres = spark.read.parquet(f"{tmp_path}/cluster_centres.parquet").collect()
    assert len(rows) == len(players) == sum(centre.players for centre in centres)
    if not players:
        return
    rows_by_player = {row[:4]: row for row in rows}
    assert np.allclose(
        [rows_by_player[player[2:6]][4:7] for player in players], profiles
    )
    labels = np.array([rows_by_player[player[2:6]].cluster_no for player in players])
    means = np.array([profiles[labels == label].mean(axis=0) for label in range(6)])
    assert np.allclose([centre[2:] for centre in sorted(centres)], means)
    squared_distances = ((profiles[:, None] - means) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((profiles - means[labels]) ** 2).sum() <= 0.4 * (profiles**2).sum()
