"""DuckDB SQL equivalents of the streaming jobs' final results after all input is processed."""

from pitchledger.jobs.cleaning_sql import GOLD_FIXTURES
from pitchledger.jobs.shared_sql import (
    FIXTURE_ROWS,
    PLAYER_ROWS,
    day,
    count_outcomes,
    text,
    total,
    to_int_or_zero,
)

STREAM_GOLD_FIXTURES = f"""
SELECT file_id, line_no, league, season, match_date, team, opponent, gf, ga FROM ({GOLD_FIXTURES})
"""

STREAM_LEAGUE_TABLE = f"""
WITH {FIXTURE_ROWS}
SELECT league, season, team, 3 * count(*) FILTER (gf > ga) + count(*) FILTER (gf = ga) AS points,
       {total(to_int_or_zero("gf"))} AS goals_for, {total(to_int_or_zero("ga"))} AS goals_against,
       count(*) AS matches_played, {count_outcomes("gf", "ga")}
FROM latest_views WHERE comp = league AND gf + ga IS NOT NULL GROUP BY ALL
"""

STREAM_PLAYER_STATS = f"""
WITH {PLAYER_ROWS}
SELECT league, season, team, player, file_id, goals, assists, matches_played, yellows, reds
FROM latest_players
"""

STREAM_CONFIRM_SCORES = f"""
WITH {FIXTURE_ROWS}, reports AS (
    SELECT DISTINCT match_date, team, opponent, {to_int_or_zero("gf")} AS scored, {to_int_or_zero("ga")} AS conceded,
           scraped_at
    FROM usable_fixtures WHERE gf + ga IS NOT NULL
)
SELECT a.match_date, a.team AS team_a, b.team AS team_b, a.scored AS goals_a, b.scored AS goals_b,
       min(greatest(a.scraped_at, b.scraped_at)) AS confirmed_at
FROM reports a JOIN reports b
  ON a.match_date = b.match_date AND a.team = b.opponent AND a.opponent = b.team
 AND a.scored = b.conceded AND a.conceded = b.scored
WHERE a.team < b.team AND abs(epoch_us(a.scraped_at) - epoch_us(b.scraped_at)) <= 720 * 3600000000
GROUP BY ALL
"""

STREAM_DAILY_INTAKE = f"""
SELECT make_timestamp(epoch_us(scraped_at))::DATE AS scrape_day, count(*) AS rows_received,
       count(DISTINCT line) AS lines, count(DISTINCT file_id) AS files,
       count(DISTINCT line) FILTER (undated) AS undated_lines,
       count(DISTINCT line) FILTER (unscored AND NOT undated) AS unscored_lines
FROM (
    SELECT scraped_at, file_id, (file_id, line_no) AS line, {day("match_date")} IS NULL AS undated,
           {text("gf")} IS NULL OR {text("ga")} IS NULL AS unscored
    FROM raw_fixtures
) GROUP BY ALL
"""
