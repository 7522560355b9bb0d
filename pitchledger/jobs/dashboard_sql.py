"""DuckDB SQL equivalents of the dashboard jobs."""

from pitchledger.jobs.shared_sql import STANDINGS_AGGREGATES, STANDINGS_ORDER, total

_STATS = "player_stats JOIN players USING (player_id) JOIN teams USING (team_id)"
_PLAYER_TOTALS = f"""(
    SELECT player, team, {total("goals")} AS goals, {total("assists")} AS assists,
           {total("yellows")} AS yellows, {total("reds")} AS reds
    FROM {_STATS} GROUP BY ALL
)"""
_TEAM_TOTALS = f"""(
    SELECT team, {STANDINGS_AGGREGATES} FROM match_results JOIN teams USING (team_id) GROUP BY team
)"""


def _selection_filter_sql(selection_col: str, value_col: str) -> str:
    return f"(coalesce(list_count({selection_col}), 0) = 0 OR list_contains({selection_col}, {value_col}))"


TOP_SCORERS = f"""
SELECT player, team, goals FROM {_PLAYER_TOTALS} ORDER BY goals DESC, player, team LIMIT 10
"""

MOST_DECISIVE = f"""
SELECT player, team, goals, assists, goals + assists AS influence FROM {_PLAYER_TOTALS}
ORDER BY influence DESC, player, team LIMIT 10
"""

MOST_DISCIPLINED = f"""
SELECT player, team, yellows, reds, yellows + 3 * reds AS discipline_score FROM {_PLAYER_TOTALS}
ORDER BY discipline_score DESC, player, team LIMIT 10
"""

NATIONALITY_DISTRIBUTION = """
SELECT team, nationality, count(*) AS count FROM players JOIN teams USING (team_id)
WHERE nationality IS NOT NULL GROUP BY ALL ORDER BY team, count DESC, nationality
"""

TOTAL_GOALS_PER_TEAM = f"""
SELECT team, goals_for AS total_goals_for, goals_against AS total_goals_against
FROM {_TEAM_TOTALS} ORDER BY goals_for DESC, team
"""

AVG_GOALS_PER_MATCH = f"""
SELECT team, round(goals_for * 10000 / matches_played) / 10000 AS avg_scored_per_match,
       round(goals_against * 10000 / matches_played) / 10000 AS avg_conceded_per_match,
       goals_for AS total_goals_for, goals_against AS total_goals_against, matches_played
FROM {_TEAM_TOTALS} ORDER BY avg_scored_per_match DESC, team
"""

LEAGUE_TABLE = f"SELECT * FROM {_TEAM_TOTALS} ORDER BY {STANDINGS_ORDER}"

BEST_DEFENSE = f"""
SELECT team, goals_against AS goals_conceded FROM {_TEAM_TOTALS} ORDER BY goals_conceded, team
"""

MATCHES_PLAYED_PER_TEAM = f"""
SELECT team, matches_played FROM {_TEAM_TOTALS} ORDER BY matches_played DESC, team
"""

TOP_SCORER_PER_TEAM = f"""
SELECT team, first(player ORDER BY goals DESC, player) AS player, max(goals) AS goals
FROM {_PLAYER_TOTALS} GROUP BY team ORDER BY goals DESC, team
"""

TOP_SCORERS_PER_TEAM_WITH_TIES = f"""
SELECT team, player, goals FROM {_PLAYER_TOTALS}
QUALIFY goals = max(goals) OVER (PARTITION BY team) ORDER BY goals DESC, team, player
"""

LIST_TEAMS = "SELECT team_id, team FROM teams ORDER BY team, team_id"

LIST_NATIONALITIES = (
    "SELECT DISTINCT nationality FROM players WHERE nationality IS NOT NULL"
)

PLAYER_COUNT = "SELECT count(*) AS cnt FROM players"

OVERVIEW = f"""
SELECT request_id, (SELECT count(*) FROM teams) AS teams,
       (SELECT count(*) FROM {_TEAM_TOTALS} WHERE {_selection_filter_sql("team_names", "team")})
           AS teams_with_results,
       (SELECT count(*) FROM players) AS players
FROM report_requests
"""

FILTERED_PLAYER_RANKINGS = f"""
WITH selected AS (
    SELECT request_id, least(greatest(coalesce(top_n, 10), 3), 50) AS places, player, team,
           {total("goals")} AS top_scorers,
           {total("goals")} + {total("assists")} AS most_decisive,
           {total("yellows")} + 3 * {total("reds")} AS most_disciplined
    FROM {_STATS} JOIN report_requests
      ON {_selection_filter_sql("team_names", "team")} AND {_selection_filter_sql("nationalities", "nationality")}
    GROUP BY ALL
)
SELECT request_id, report,
       row_number() OVER (
           PARTITION BY request_id, report ORDER BY score DESC, player, team)::INTEGER AS place,
       player, team, score
FROM selected UNPIVOT (score FOR report IN (top_scorers, most_decisive, most_disciplined))
QUALIFY place <= places
"""

FILTERED_LEAGUE_TABLE = f"""
SELECT request_id, line.*
FROM {_TEAM_TOTALS} line JOIN report_requests ON {_selection_filter_sql("team_names", "team")}
"""

NATIONALITY_DRILLDOWN = f"""
SELECT request_id, team, nationality, count
FROM ({NATIONALITY_DISTRIBUTION}) JOIN report_requests
  ON {_selection_filter_sql("team_names", "team")} AND {_selection_filter_sql("nationalities", "nationality")}
WHERE coalesce(chart_team, '(All)') IN ('(All)', team)
"""


def _export_sql(
    name: str, report_sql: str, measure: str, detail: str = "NULL", order: str = ""
) -> str:
    return f"""
    SELECT '{name}.csv' AS file_name,
           row_number() OVER (ORDER BY {order or f"{measure} DESC, team"}) AS row_no,
           team, {detail}::VARCHAR AS detail, {measure}::DOUBLE AS measure
    FROM ({report_sql})"""


def _player_export_sql(name: str, report_sql: str, measure: str) -> str:
    return _export_sql(
        name, report_sql, measure, "player", f"{measure} DESC, player, team"
    )


EXPORT_DASHBOARD_REPORTS = " UNION ALL ".join(
    [
        _player_export_sql("top_scorers", TOP_SCORERS, "goals"),
        _player_export_sql("decisive_players", MOST_DECISIVE, "influence"),
        _player_export_sql("discipline", MOST_DISCIPLINED, "discipline_score"),
        _export_sql(
            "nationalities",
            NATIONALITY_DISTRIBUTION,
            "count",
            "nationality",
            "team, count DESC, nationality",
        ),
        _export_sql("goals_per_team", TOTAL_GOALS_PER_TEAM, "total_goals_for"),
        _export_sql("avg_goals_per_match", AVG_GOALS_PER_MATCH, "avg_scored_per_match"),
        _export_sql("league_table", LEAGUE_TABLE, "points", order=STANDINGS_ORDER),
        _export_sql(
            "best_defense", BEST_DEFENSE, "goals_conceded", order="goals_conceded, team"
        ),
        _export_sql("top_scorer_per_team", TOP_SCORER_PER_TEAM, "goals", "player"),
        _export_sql("matches_per_team", MATCHES_PLAYED_PER_TEAM, "matches_played"),
    ]
)
