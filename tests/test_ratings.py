from collections import Counter, defaultdict
from itertools import groupby

import numpy as np

from pitchledger.jobs import modelling
from pitchledger.jobs.shared_sql import PLAYED
from tests.support import assert_rows


def test_elo_ratings_match_sequential_reference(spark, data_dir, duck):
    matches = duck.sql(f"""
        WITH {PLAYED}
        SELECT strftime(match_date, '%Y-%m') AS month, team, opponent, (sign(gf - ga) + 1) / 2
        FROM appearances LEFT JOIN competitions USING (competition_id)
        WHERE competition IS DISTINCT FROM 'Club Friendlies' ORDER BY month
    """).fetchall()
    ratings = defaultdict(lambda: 1500.0)
    for _, monthly_matches in groupby(matches, lambda match: match[0]):
        prior = ratings.copy()
        for _, team, opponent, score in monthly_matches:
            ratings[team] += 20 * (
                score - 1 / (1 + 10 ** ((prior[opponent] - prior[team]) / 400))
            )
    match_counts = Counter(match[1] for match in matches)
    expected = [(team, count, ratings[team]) for team, count in match_counts.items()]
    assert_rows(modelling.elo_ratings(spark, data_dir), expected)


def test_schedule_adjusted_ratings_match_dense_solution(spark, data_dir, duck):
    matches = duck.sql(
        f"WITH {PLAYED} SELECT season_id, team, opponent, sign(gf - ga) FROM appearances"
    ).fetchall()
    index = {key: i for i, key in enumerate({match[:2] for match in matches})}
    adjacency = np.zeros((len(index), len(index)))
    outcome_counts = {outcome: np.zeros(len(index), int) for outcome in (1, 0, -1)}
    for season, team, opponent, outcome in matches:
        adjacency[index[season, team], index[season, opponent]] += 1
        outcome_counts[outcome][index[season, team]] += 1
    played = sum(outcome_counts.values())
    wins = outcome_counts[1]
    losses = outcome_counts[-1]
    ratings = np.linalg.solve(
        np.diag(played + 2) - adjacency, 3000 + 400 * (wins - losses)
    )
    metrics = [played, wins, losses, ratings, adjacency @ ratings / played]
    expected = [
        (*key, *(metric[i].item() for metric in metrics)) for key, i in index.items()
    ]
    assert_rows(modelling.schedule_adjusted_ratings(spark, data_dir), expected)


def test_team_pools_match_reference_connected_components(spark, data_dir, duck):
    pools = {team: {team} for (team,) in duck.sql("SELECT team FROM teams").fetchall()}
    edges = duck.sql(
        f"WITH {PLAYED} SELECT DISTINCT home_team, away_team FROM named_matches"
    )
    for home, away in edges.fetchall():
        merged = pools[home] | pools[away]
        pools.update(dict.fromkeys(merged, merged))
    expected = [(team, min(pool), len(pool)) for team, pool in pools.items()]
    assert_rows(modelling.connected_team_pools(spark, data_dir), expected)
