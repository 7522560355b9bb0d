"""DuckDB SQL equivalents of the cleaning jobs."""

from pitchledger.jobs.shared_sql import (
    FIXTURE_ROWS,
    IS_PLAYER,
    PLAYER_ROWS,
    SOURCE_ORDER,
    TEAM,
    day,
    goals,
    kickoff,
    number,
    outcome,
    text,
)

_TYPED_FIXTURES = f"""(
    SELECT file_id, line_no, league, season, {TEAM} AS team, {day("match_date")} AS match_date,
           {kickoff("kickoff")} AS kickoff, comp, round_name, day_name, venue, result_code,
           coalesce({goals("gf")}, 0) AS gf, coalesce({goals("ga")}, 0) AS ga, opponent,
           coalesce({number("xg")}, 0) AS xg, coalesce({number("xga")}, 0) AS xga,
           coalesce({number("poss")}, 0) AS poss, coalesce({number("attendance")}, 0) AS attendance,
           captain, formation, opp_formation, referee, notes, team_url, scraped_at, folder
    FROM raw_fixtures
)"""
_OWN_FOLDER = "lower(folder) IS DISTINCT FROM 'all_teams'"

SILVER_FIXTURES = f"""
SELECT * EXCLUDE (scraped_at, folder) FROM {_TYPED_FIXTURES}
QUALIFY row_number() OVER (PARTITION BY file_id, match_date, team, opponent ORDER BY line_no) = 1
"""

SILVER_PLAYER_STATS = f"""
WITH {PLAYER_ROWS}
SELECT * EXCLUDE (scraped_at, folder) FROM player_lines
QUALIFY row_number() OVER (PARTITION BY file_id, player, team ORDER BY line_no) = 1
"""

GOLD_FIXTURES = f"""
SELECT * EXCLUDE (scraped_at, folder) FROM {_TYPED_FIXTURES} WHERE {_OWN_FOLDER}
QUALIFY row_number() OVER (PARTITION BY match_date, team, opponent ORDER BY {SOURCE_ORDER}) = 1
"""

GOLD_PLAYER_STATS = f"""
WITH {PLAYER_ROWS}
SELECT * EXCLUDE (scraped_at, folder) FROM player_lines WHERE {_OWN_FOLDER}
QUALIFY row_number() OVER (PARTITION BY league, season, player, team ORDER BY {SOURCE_ORDER}) = 1
"""

REPLACE_TEAM_CSVS = r"""
WITH named AS (
    SELECT *, replace(trim(regexp_replace(team_name, '[^\pL\pN _-]', '', 'g'), ' '), ' ', '_') slug
    FROM raw_fixtures
)
SELECT DISTINCT league, season, slug, file_id, line_no, team_name,
       nullif(match_date, '') AS match_date, nullif(opponent, '') AS opponent,
       nullif(gf, '') AS gf, nullif(ga, '') AS ga, nullif(notes, '') AS notes
FROM named WHERE slug <> ''
QUALIFY rank() OVER (PARTITION BY league, season, slug ORDER BY scraped_at DESC, file_id DESC) = 1
"""

COUNT_DUPLICATES = f"""
SELECT kind, file_id, count(*) AS rows_landed, count(DISTINCT line_no) AS lines,
       count(DISTINCT (match_day, team, name)) AS rows_kept, lines - rows_kept AS rows_removed
FROM (
    SELECT 'scores_fixtures' AS kind, file_id, line_no, {day("match_date")} AS match_day,
           {TEAM} AS team, opponent AS name
    FROM raw_fixtures
    UNION ALL
    SELECT 'standard_stats', file_id, line_no, NULL, {TEAM}, {text("player")} FROM raw_player_stats
)
GROUP BY kind, file_id
"""

REJECTED_ROWS = f"""
WITH {FIXTURE_ROWS}, {PLAYER_ROWS}
SELECT * FROM (
    SELECT 'scores_fixtures' AS kind, file_id, line_no, league, season,
           CASE WHEN match_date IS NULL THEN 'bad_date' WHEN opponent IS NULL THEN 'no_opponent'
                WHEN team IS NULL THEN 'no_team' WHEN team = opponent THEN 'own_opponent'
           END AS reason
    FROM fixture_lines
    UNION ALL
    SELECT 'standard_stats', file_id, line_no, league, season,
           CASE WHEN player IS NULL THEN 'no_player' WHEN player = 'Player' THEN 'header_line'
                WHEN NOT ({IS_PLAYER}) THEN 'total_row' WHEN team IS NULL THEN 'no_team' END
    FROM player_lines
) WHERE reason IS NOT NULL
"""

ORIENT_FIXTURES = f"""
WITH {FIXTURE_ROWS}
SELECT file_id, line_no, league, season, match_date, kickoff, comp, round_name, venue, home_team,
       away_team, home_view, home_goals, away_goals,
       {outcome("home_goals", "away_goals")} AS home_outcome
FROM oriented
"""
