"""DuckDB SQL equivalents of the loading jobs' results."""

from pitchledger.jobs.shared_sql import (
    FIXTURE_ROWS,
    NEWEST_FIRST,
    PLAYER_ROWS,
    SOURCE_ORDER,
    outcome,
    total,
)
from pitchledger.sources.schemas import MODEL_SCHEMAS, TEXT

_TEAM_KEY = "league, season, team"
_PLAYER_KEY = f"{_TEAM_KEY}, player"
_MATCH_KEY = "league, season, match_date, home_team, away_team"
_RESULT_KEY = f"{_MATCH_KEY}, team"
_MEASURES = ("goals", "assists", "matches_played", "yellows", "reds")

_STORE_AND_BATCH = f"""
WITH {FIXTURE_ROWS}, {PLAYER_ROWS}, stored_teams AS (
    SELECT team_id, competition AS league, season, team
    FROM teams JOIN competitions USING (competition_id) JOIN seasons USING (season_id)
), stored_players AS (
    FROM players JOIN stored_teams USING (team_id)
), stored_stats AS (
    FROM player_stats JOIN stored_players USING (player_id)
), stored_matches AS (
    SELECT m.*, h.league, h.season, h.team AS home_team, a.team AS away_team
    FROM football_matches m
    JOIN stored_teams h ON h.team_id = m.home_team_id
    JOIN teams a ON a.team_id = m.away_team_id
), stored_results AS (
    SELECT r.*, {_RESULT_KEY}
    FROM match_results r JOIN stored_matches USING (match_id) JOIN teams USING (team_id)
), batch_competitions AS (
    SELECT league AS competition FROM raw_fixtures
    UNION SELECT league FROM raw_player_stats
    UNION SELECT comp FROM oriented WHERE comp IS NOT NULL
), batch_seasons AS (
    SELECT season FROM raw_fixtures UNION SELECT season FROM raw_player_stats
), batch_teams AS (
    SELECT {_TEAM_KEY} FROM fixture_lines WHERE team IS NOT NULL
    UNION SELECT {_TEAM_KEY} FROM player_lines WHERE team IS NOT NULL
    UNION SELECT league, season, opponent FROM fixture_lines
          WHERE team IS NOT NULL AND opponent IS NOT NULL AND match_date IS NOT NULL
), batch_players AS (
    FROM usable_players
    QUALIFY row_number() OVER (PARTITION BY {_PLAYER_KEY} ORDER BY {SOURCE_ORDER}) = 1
), batch_matches AS (
    FROM oriented QUALIFY row_number() OVER (
        PARTITION BY {_MATCH_KEY} ORDER BY home_view DESC, {SOURCE_ORDER}) = 1
), batch_scores AS (
    FROM oriented QUALIFY row_number() OVER (PARTITION BY {_MATCH_KEY} ORDER BY {NEWEST_FIRST}) = 1
), batch_results AS (
    SELECT {_MATCH_KEY}, home_team AS team, home_goals AS goals_for, away_goals AS goals_against
    FROM batch_scores
    UNION ALL SELECT {_MATCH_KEY}, away_team, away_goals, home_goals FROM batch_scores
)"""

LOAD_COMPETITIONS_SEASONS = f"""{_STORE_AND_BATCH}
SELECT dimension, label, min(id) AS stored_id, stored_id IS NULL AS is_new
FROM (
    SELECT 'competition' AS dimension, competition AS label, competition_id AS id FROM competitions
    UNION ALL SELECT 'competition', competition, NULL FROM batch_competitions
    UNION ALL SELECT 'season', season, season_id FROM seasons
    UNION ALL SELECT 'season', season, NULL FROM batch_seasons
) GROUP BY dimension, label
"""

LOAD_TEAMS = f"""{_STORE_AND_BATCH}
SELECT {_TEAM_KEY}, min(team_id) AS stored_id, stored_id IS NULL AS is_new
FROM (FROM stored_teams UNION ALL BY NAME FROM batch_teams) GROUP BY {_TEAM_KEY}
"""

LOAD_PLAYERS = f"""{_STORE_AND_BATCH}
SELECT {_PLAYER_KEY}, pos, nationality, player_id AS stored_id, player_id IS NULL AS is_new
FROM (FROM stored_players UNION ALL BY NAME FROM batch_players)
QUALIFY row_number() OVER (PARTITION BY {_PLAYER_KEY} ORDER BY player_id NULLS LAST) = 1
"""

UPSERT_PLAYER_STATS = f"""{_STORE_AND_BATCH}
SELECT {_PLAYER_KEY},
       {", ".join(f"coalesce(b.{name}, s.{name}) AS {name}" for name in _MEASURES)},
       CASE WHEN s.goals IS NULL THEN 'inserted' WHEN b.goals IS NULL THEN 'kept'
            ELSE 'updated' END AS action
FROM latest_players b FULL JOIN (
    SELECT {_PLAYER_KEY}, {", ".join(f"{total(name)} AS {name}" for name in _MEASURES)}
    FROM stored_stats GROUP BY ALL
) s USING ({_PLAYER_KEY})
"""

LOAD_MATCHES = f"""{_STORE_AND_BATCH}
SELECT {_MATCH_KEY}, kickoff, round_name, venue, competition, match_id AS stored_id,
       match_id IS NULL AS is_new
FROM (
    SELECT * FROM stored_matches LEFT JOIN competitions USING (competition_id)
    UNION ALL BY NAME SELECT *, coalesce(comp, league) AS competition FROM batch_matches
)
QUALIFY row_number() OVER (PARTITION BY {_MATCH_KEY} ORDER BY match_id NULLS LAST) = 1
"""

UPSERT_RESULTS = f"""{_STORE_AND_BATCH}
SELECT {_RESULT_KEY}, coalesce(b.goals_for, s.goals_for) AS goals_for,
       coalesce(b.goals_against, s.goals_against) AS goals_against,
       coalesce({outcome("b.goals_for", "b.goals_against")}, s.outcome) AS outcome,
       CASE WHEN s.result_id IS NULL THEN 'inserted' WHEN b.goals_for IS NULL THEN 'kept'
            ELSE 'updated' END AS action
FROM batch_results b FULL JOIN (
    FROM stored_results QUALIFY result_id = max(result_id) OVER (PARTITION BY {_RESULT_KEY})
) s USING ({_RESULT_KEY})
"""

BUILD_MODEL = f"""{_STORE_AND_BATCH}
SELECT {_TEAM_KEY}, count(player) AS players, {total("goals")} AS player_goals,
       {total("assists")} AS player_assists, {total("matches_played")} AS appearances,
       {total("yellows")} AS yellows, {total("reds")} AS reds,
       count(*) FILTER (team = home_team) AS home_matches,
       count(*) FILTER (team = away_team) AS away_matches,
       count(*) FILTER (goals_for > goals_against) AS wins,
       count(*) FILTER (goals_for = goals_against) AS draws,
       count(*) FILTER (goals_for < goals_against) AS losses,
       {total("goals_for")} AS goals_for, {total("goals_against")} AS goals_against
FROM (FROM batch_teams UNION ALL BY NAME FROM latest_players UNION ALL BY NAME FROM batch_results)
GROUP BY {_TEAM_KEY}
"""


def _reload_counts_sql(
    table: str, stored: str, batch: str, key: str, overwrite: bool = False
) -> str:
    return f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
        (SELECT count(*) FROM {batch} ANTI JOIN {stored} USING ({key})) AS keys_inserted,
        (SELECT count(*) FROM {batch} SEMI JOIN {stored} USING ({key}) WHERE {overwrite})
            AS keys_updated,
        (SELECT count(*) FROM {stored} SEMI JOIN {batch} USING ({key}) WHERE {overwrite})
            AS rows_replaced"""


_RELOADED_TABLES = " UNION ALL ".join(
    [
        _reload_counts_sql(
            "competitions", "competitions", "batch_competitions", "competition"
        ),
        _reload_counts_sql("seasons", "seasons", "batch_seasons", "season"),
        _reload_counts_sql("teams", "stored_teams", "batch_teams", _TEAM_KEY),
        _reload_counts_sql("players", "stored_players", "batch_players", _PLAYER_KEY),
        _reload_counts_sql(
            "player_stats", "stored_stats", "latest_players", _PLAYER_KEY, True
        ),
        _reload_counts_sql(
            "football_matches", "stored_matches", "batch_matches", _MATCH_KEY
        ),
        _reload_counts_sql(
            "match_results", "stored_results", "batch_results", _RESULT_KEY, True
        ),
    ]
)

RELOAD_MODEL = f"""{_STORE_AND_BATCH}
SELECT *, rows_before - rows_replaced + keys_updated + keys_inserted AS rows_after
FROM ({_RELOADED_TABLES})
"""


def _table_profile_sql(table: str, published_name: str) -> str:
    schema = MODEL_SCHEMAS[table]
    null_count_expr = " + ".join(f"({name} IS NULL)::INTEGER" for name in schema.names)
    text_columns = "".join(
        f"{field.name}, " for field in schema if field.dataType == TEXT
    )
    return f"""
    SELECT '{published_name}' AS table_name, count(*) AS row_count, min({schema.names[0]}) AS min_id,
           max({schema.names[0]}) AS max_id, {total(null_count_expr)} AS null_cells,
           {total(f"length(concat({text_columns}''))")} AS text_chars
    FROM {table}"""


PUBLISH_MODEL = " UNION ALL ".join(
    [
        _table_profile_sql("competitions", "competition"),
        _table_profile_sql("seasons", "saison"),
        _table_profile_sql("teams", "equipe"),
        _table_profile_sql("players", "joueur"),
        _table_profile_sql("player_stats", "statistiquejoueur"),
        _table_profile_sql("football_matches", "match"),
        _table_profile_sql("match_results", "resultatmatch"),
    ]
)
