"""Compare jobs with their DuckDB reference queries on sample, edge-case and empty tables."""

import pytest

from pitchledger.cli import JOBS
from pitchledger.jobs import (
    analysis_sql,
    cleaning_sql,
    dashboard_sql,
    landing_sql,
    live_sql,
    loading_sql,
    quality_sql,
)
from tests.support import assert_rows

MODULES = (
    analysis_sql,
    cleaning_sql,
    dashboard_sql,
    landing_sql,
    live_sql,
    loading_sql,
    quality_sql,
)
STATEMENTS = {
    name: getattr(module, name.upper())
    for name in JOBS
    for module in MODULES
    if hasattr(module, name.upper())
}
SORTED_REPORTS = {
    "top_scorers",
    "most_decisive",
    "most_disciplined",
    "nationality_distribution",
    "total_goals_per_team",
    "avg_goals_per_match",
    "league_table",
    "best_defense",
    "matches_played_per_team",
    "top_scorer_per_team",
    "top_scorers_per_team_with_ties",
    "list_teams",
}


@pytest.mark.parametrize("job_name", STATEMENTS)
def test_job_matches_reference_sql(duck, job_result, job_name):
    (columns, rows), expected = job_result, duck.sql(STATEMENTS[job_name])
    assert columns == list(expected.columns)
    assert_rows(rows, expected.fetchall(), ordered=job_name in SORTED_REPORTS)
