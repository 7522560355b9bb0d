"""DuckDB SQL implementations of the data quality jobs."""

from pitchledger.jobs.shared_sql import (
    FIXTURE_ROWS,
    IS_PLAYER,
    PLAYED,
    PLAYER_NUMBERS,
    PLAYER_ROWS,
    SOURCE_ORDER,
    day,
    goals,
    kickoff,
    number,
    outcome,
    text,
    total,
    to_int_or_zero,
)

_AUDITED = [
    ("scores_fixtures", "raw_fixtures", "match_date", day),
    ("scores_fixtures", "raw_fixtures", "kickoff", kickoff),
    *(("scores_fixtures", "raw_fixtures", column, goals) for column in ("gf", "ga")),
    *(
        ("scores_fixtures", "raw_fixtures", column, number)
        for column in ("xg", "xga", "poss", "attendance")
    ),
    *(
        ("standard_stats", "raw_player_stats", column, number)
        for column in PLAYER_NUMBERS
    ),
]
_AUDITED_CELLS = " UNION ALL ".join(
    f"""SELECT DISTINCT '{kind}' AS kind, file_id, line_no, league, '{column}' AS column_name,
               {text(column)} AS cell, {parse(column)} IS NOT NULL AS valid
        FROM {table}"""
    for kind, table, column, parse in _AUDITED
)

COERCION_AUDIT = f"""
SELECT kind, league, column_name, {total("if(cell IS NULL, n, 0)")} AS missing_cells,
       {total("if(valid, n, 0)")} AS valid_cells, {total("if(invalid, n, 0)")} AS invalid_cells,
       first(cell ORDER BY n DESC, cell) FILTER (invalid) AS top_invalid
FROM (
    SELECT kind, league, column_name, cell, valid, cell IS NOT NULL AND NOT valid AS invalid,
           count(*) AS n
    FROM ({_AUDITED_CELLS}) GROUP BY ALL
) GROUP BY ALL
"""

MIRROR_CONFLICTS = f"""
WITH {FIXTURE_ROWS}
SELECT match_date, team_a, team_b, a.gf AS a_gf, a.ga AS a_ga, b.gf AS b_gf, b.ga AS b_ga,
       CASE WHEN a.team IS NULL OR b.team IS NULL THEN 'one_sided'
            WHEN a.gf + a.ga + b.gf + b.ga IS NULL THEN 'no_score'
            WHEN a.gf <> b.ga OR a.ga <> b.gf THEN 'score_differs'
            WHEN lower(a.venue || '/' || b.venue) IN ('home/away', 'away/home', 'neutral/neutral')
            THEN 'agree' ELSE 'venue_differs' END AS status
FROM (SELECT *, team AS team_a, opponent AS team_b FROM latest_views WHERE team < opponent) a
FULL JOIN (SELECT *, opponent AS team_a, team AS team_b FROM latest_views WHERE team > opponent) b
USING (match_date, team_a, team_b)
"""

FIXTURE_CORRECTIONS = f"""
WITH {FIXTURE_ROWS}, changes AS (
    SELECT * FROM usable_fixtures
    WINDOW scrapes AS (PARTITION BY match_date, team, opponent ORDER BY {SOURCE_ORDER})
    QUALIFY row_number() OVER scrapes = 1
         OR gf IS DISTINCT FROM lag(gf) OVER scrapes OR ga IS DISTINCT FROM lag(ga) OVER scrapes
)
SELECT match_date, team, opponent, (row_number() OVER history)::INTEGER AS version_no, gf, ga,
       file_id, scraped_at AS valid_from, lead(scraped_at) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY match_date, team, opponent ORDER BY {SOURCE_ORDER})
"""

_RECONCILED = {"goals": "gls", "assists": "ast", "yellows": "crdy", "reds": "crdr"}
_LISTED_SUMS = ", ".join(
    f"{total(f'if({IS_PLAYER}, {to_int_or_zero(column)}, 0)')} AS {alias}"
    for alias, column in _RECONCILED.items()
)
_STATED_TOTALS = ", ".join(
    f"max({to_int_or_zero(column)}::BIGINT) FILTER (player = 'Squad Total') AS total_{alias}"
    for alias, column in _RECONCILED.items()
)

RECONCILE_SQUAD_TOTALS = f"""
WITH {PLAYER_ROWS}
SELECT file_id, team, count(*) FILTER ({IS_PLAYER}) AS players, {_LISTED_SUMS}, {_STATED_TOTALS},
       CASE WHEN total_goals IS NULL THEN 'no_total'
            WHEN goals = total_goals AND assists = total_assists AND yellows = total_yellows
             AND reds = total_reds THEN 'balanced' ELSE 'differs' END AS status
FROM (
    FROM player_lines WHERE team IS NOT NULL AND player IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id, team, player)
) GROUP BY file_id, team
"""


def _violations_sql(table: str, id_column: str, rule: str, clause: str) -> str:
    columns = f"'{table}' AS table_name, t.{id_column} AS row_id, '{rule}' AS rule"
    return f"SELECT {columns} FROM {table} t {clause}"


def _key_violation_queries(
    table: str, id_column: str, key: str, **links: str
) -> list[str]:
    duplicate_clause = (
        f"QUALIFY {id_column} > min({id_column}) OVER (PARTITION BY {key})"
    )
    orphan_clauses = [
        f"WHERE {fk_column} NOT IN (SELECT {parent_ids})"
        for fk_column, parent_ids in links.items()
    ]
    return [
        _violations_sql(table, id_column, "repeated_key", duplicate_clause),
        *(
            _violations_sql(table, id_column, "dangling", clause)
            for clause in orphan_clauses
        ),
    ]


_TEAM_IDS = "team_id FROM teams"
_EDITION_IDS = {
    "competition_id": "competition_id FROM competitions",
    "season_id": "season_id FROM seasons",
}

AUDIT_MODEL = "\nUNION ".join(
    [
        *_key_violation_queries("competitions", "competition_id", "competition"),
        *_key_violation_queries("seasons", "season_id", "season"),
        *_key_violation_queries(
            "teams", "team_id", "team, competition_id, season_id", **_EDITION_IDS
        ),
        *_key_violation_queries(
            "players", "player_id", "player, team_id", team_id=_TEAM_IDS
        ),
        *_key_violation_queries(
            "player_stats", "stats_id", "player_id", player_id="player_id FROM players"
        ),
        *_key_violation_queries(
            "football_matches",
            "match_id",
            "match_date, home_team_id, away_team_id",
            home_team_id=_TEAM_IDS,
            away_team_id=_TEAM_IDS,
            **_EDITION_IDS,
        ),
        *_key_violation_queries(
            "match_results",
            "result_id",
            "match_id, team_id",
            match_id="match_id FROM football_matches",
            team_id=_TEAM_IDS,
        ),
        _violations_sql(
            "players",
            "player_id",
            "no_stats",
            "ANTI JOIN player_stats USING (player_id)",
        ),
        *(
            _violations_sql(
                "football_matches",
                "match_id",
                "missing_result",
                f"ANTI JOIN match_results r ON r.match_id = t.match_id AND r.team_id = {team_column}",
            )
            for team_column in ("home_team_id", "away_team_id")
        ),
        _violations_sql(
            "match_results",
            "result_id",
            "wrong_team",
            """JOIN football_matches USING (match_id)
               WHERE team_id NOT IN (home_team_id, away_team_id)""",
        ),
        _violations_sql(
            "match_results",
            "result_id",
            "incomplete",
            "WHERE goals_for IS NULL OR goals_against IS NULL OR outcome IS NULL",
        ),
        _violations_sql(
            "match_results",
            "result_id",
            "wrong_outcome",
            f"WHERE outcome <> {outcome('goals_for', 'goals_against')}",
        ),
    ]
)

REPAIR_STALE_RESULTS = f"""
WITH {PLAYED}
SELECT * FROM (
    SELECT own.result_id, match_id, own.team_id, own.goals_for, other.goals_for AS goals_against,
           {outcome("own.goals_for", "other.goals_for")} AS outcome,
           own.goals_against AS old_goals_against, own.outcome AS old_outcome
    FROM football_matches
    JOIN current_results own USING (match_id) JOIN current_results other USING (match_id)
    WHERE own.team_id <> other.team_id AND own.goals_for IS NOT NULL AND other.goals_for IS NOT NULL
      AND own.team_id IN (home_team_id, away_team_id)
      AND other.team_id IN (home_team_id, away_team_id)
) WHERE goals_against IS DISTINCT FROM old_goals_against OR outcome IS DISTINCT FROM old_outcome
"""

STALE_SCRAPES = f"""
WITH {FIXTURE_ROWS}
SELECT own.league, own.season, own.team, count(*) AS missing_scores,
       min(match_date) AS first_missing, max(own.scraped_at) AS scraped_at
FROM latest_views own JOIN latest_views other USING (match_date)
WHERE other.team = own.opponent AND other.opponent = own.team
  AND own.gf + own.ga IS NULL AND other.gf + other.ga IS NOT NULL
GROUP BY ALL
"""

RECONCILE_TEAM_GOALS = f"""
WITH {FIXTURE_ROWS}, {PLAYER_ROWS}, by_fixtures AS (
    SELECT league, season, team, count(*) AS played, {total(to_int_or_zero("gf"))} AS fixture_goals
    FROM latest_views WHERE comp = league AND gf IS NOT NULL AND ga IS NOT NULL GROUP BY ALL
), by_players AS (
    SELECT league, season, team, {total("goals")} AS player_goals FROM latest_players GROUP BY ALL
)
SELECT *, fixture_goals - player_goals AS uncredited
FROM by_fixtures FULL JOIN by_players USING (league, season, team)
"""


def _canonical_ids_sql(
    table: str, id_column: str, natural_key: str, pick: str = "min", **parents: str
) -> str:
    """Build a CTE mapping each row id to its key's canonical id after deduplicating ``parents``."""
    joins = [
        f"LEFT JOIN kept_{parent} by_{fk} ON by_{fk}.row_id = {fk}"
        for fk, parent in parents.items()
    ]
    partition_keys = [
        *natural_key.split(),
        *(f"coalesce(by_{fk}.kept_id, {fk})" for fk in parents),
    ]
    return f"""kept_{table} AS (
    SELECT '{table}' AS table_name, {id_column} AS row_id,
           {pick}({id_column}) OVER (PARTITION BY {", ".join(partition_keys)}) AS kept_id
    FROM {table} {" ".join(joins)}
)"""


_KEPT_IDS = (
    _canonical_ids_sql("competitions", "competition_id", "competition"),
    _canonical_ids_sql("seasons", "season_id", "season"),
    _canonical_ids_sql(
        "teams", "team_id", "team", competition_id="competitions", season_id="seasons"
    ),
    _canonical_ids_sql("players", "player_id", "player", team_id="teams"),
    _canonical_ids_sql("player_stats", "stats_id", "", player_id="players"),
    _canonical_ids_sql(
        "football_matches",
        "match_id",
        "match_date",
        home_team_id="teams",
        away_team_id="teams",
    ),
    _canonical_ids_sql(
        "match_results",
        "result_id",
        "",
        pick="max",
        match_id="football_matches",
        team_id="teams",
    ),
)
MERGE_REPEATED_KEYS = f"""
WITH {", ".join(_KEPT_IDS)}
FROM (
    FROM kept_competitions UNION ALL FROM kept_seasons UNION ALL FROM kept_teams
    UNION ALL FROM kept_players UNION ALL FROM kept_football_matches
    UNION ALL FROM kept_player_stats UNION ALL FROM kept_match_results
)
WHERE row_id <> kept_id
"""
