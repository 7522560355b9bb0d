"""DuckDB reference queries for the exact (non-approximate) analysis jobs."""

from pitchledger.jobs.shared_sql import (
    FIXTURE_ROWS,
    PLAYED,
    PLAYER_ROWS,
    STANDINGS_AGGREGATES,
    STANDINGS_ORDER,
    count_outcomes,
    total,
)

SEASON_STANDINGS = f"""
SELECT competition, season, team,
       row_number() OVER (PARTITION BY competition, season ORDER BY {STANDINGS_ORDER})::INTEGER place,
       * EXCLUDE (competition, season, team)
FROM (
    SELECT competition, season, team, {STANDINGS_AGGREGATES}
    FROM match_results JOIN football_matches USING (match_id)
    JOIN competitions USING (competition_id) JOIN seasons USING (season_id)
    JOIN teams USING (team_id)
    GROUP BY competition, season, team
)
"""

SEASON_TOP_SCORERS = f"""
SELECT competition, season,
       row_number() OVER (
           PARTITION BY competition, season ORDER BY goals DESC, player, team)::INTEGER AS place,
       player, team, goals, assists, matches_played
FROM (
    SELECT competition, season, player, team, {total("goals")} AS goals,
           {total("assists")} AS assists, {total("matches_played")} AS matches_played
    FROM player_stats JOIN players USING (player_id) JOIN teams USING (team_id)
    JOIN competitions USING (competition_id) JOIN seasons USING (season_id)
    GROUP BY ALL
) QUALIFY place <= 10
"""

STANDINGS_BY_MATCHDAY = f"""
WITH {PLAYED}
SELECT competition_id, season_id, match_date, team,
       row_number() OVER (
           PARTITION BY competition_id, season_id, match_date ORDER BY {STANDINGS_ORDER}
       )::INTEGER AS place,
       played, points, goal_diff, goals_for
FROM (
    SELECT competition_id, season_id, d.match_date, team, count(*) AS played,
           {total("earned")} AS points, {total("gf - ga")} AS goal_diff, {total("gf")} AS goals_for
    FROM (SELECT DISTINCT competition_id, season_id, match_date FROM played) d
    JOIN appearances a USING (competition_id, season_id)
    WHERE a.match_date <= d.match_date GROUP BY ALL
)
"""

HOME_AWAY_SPLITS = rf"""
WITH {PLAYED}
SELECT season_id, team,
       if(regexp_full_match(lower(venue), '[\s\pZ]*neutral[\s\pZ]*'), 'neutral', side) AS side,
       count(*) AS played, {count_outcomes("gf", "ga")}, {total("gf")} AS goals_for,
       {total("ga")} AS goals_against, avg(earned) AS points_per_match
FROM appearances GROUP BY ALL
"""

HEAD_TO_HEAD = f"""
WITH {PLAYED}
SELECT team AS team_a, opponent AS team_b, count(*) AS meetings,
       {count_outcomes("gf", "ga", "a_wins draws b_wins")}, {total("gf")} AS a_goals,
       {total("ga")} AS b_goals, min(match_date) AS first_date, max(match_date) AS last_date,
       last(CASE WHEN gf > ga THEN team WHEN gf < ga THEN opponent END
            ORDER BY match_date, match_id) AS last_winner
FROM appearances WHERE team < opponent GROUP BY team, opponent
"""


def _longest_streak_sql(pattern: str) -> str:
    return f"coalesce(list_max([length(one) FOR one IN regexp_extract_all(letters, '{pattern}')]), 0)"


TEAM_STREAKS = f"""
WITH {PLAYED}
SELECT team, length(letters) AS played, {_longest_streak_sql("W+")} AS longest_wins,
       {_longest_streak_sql("[WD]+")} AS longest_unbeaten, {_longest_streak_sql("L+")} AS longest_losses,
       right(letters, 5) AS form
FROM (
    SELECT team, string_agg('LD-W'[earned + 1], '' ORDER BY match_date, match_id) AS letters
    FROM appearances GROUP BY team
)
"""

PREMATCH_FEATURES = f"""
WITH {PLAYED}, sides AS (
    SELECT match_id, match_date, 'home' AS side, home_team AS team FROM named_matches
    UNION ALL SELECT match_id, match_date, 'away', away_team FROM named_matches
), history AS (
    SELECT s.*, a.earned, a.gf, a.ga, s.match_date - a.match_date AS days_ago
    FROM sides s LEFT JOIN appearances a ON a.team = s.team AND a.match_date < s.match_date
    QUALIFY row_number() OVER (
        PARTITION BY s.match_id, s.side ORDER BY a.match_date DESC, a.match_id DESC) <= 5
)
SELECT match_id, side, team, count(earned)::INTEGER AS form_matches,
       {total("earned")} AS form_points, {total("gf")} AS form_goals_for,
       {total("ga")} AS form_goals_against, min(days_ago)::INTEGER AS rest_days
FROM history GROUP BY ALL
"""

PLAYER_CAREERS = f"""
WITH spells AS (
    SELECT player, nationality, season, team, sum(goals) AS goals, sum(assists) AS assists,
           sum(matches_played) AS matches_played,
           dense_rank() OVER (PARTITION BY player, nationality ORDER BY season) AS season_no
    FROM players JOIN teams USING (team_id) JOIN seasons USING (season_id)
    LEFT JOIN player_stats USING (player_id)
    GROUP BY player, nationality, season, team
)
SELECT s.player, s.nationality, max(s.season_no) AS seasons, count(DISTINCT s.team) AS clubs,
       count(*) FILTER (s.season_no > 1 AND stayed.team IS NULL) AS moves,
       {total("s.goals")} AS goals, {total("s.assists")} AS assists,
       {total("s.matches_played")} AS matches_played,
       first(s.team ORDER BY s.season, s.team) AS first_team,
       last(s.team ORDER BY s.season, s.team) AS last_team
FROM spells s LEFT JOIN spells stayed
  ON stayed.player = s.player AND stayed.nationality IS NOT DISTINCT FROM s.nationality
 AND stayed.team = s.team AND stayed.season_no = s.season_no - 1
GROUP BY s.player, s.nationality
"""

PER_NINETY_LEADERS = f"""
WITH {PLAYER_ROWS}
SELECT league, season,
       row_number() OVER (
           PARTITION BY league, season ORDER BY influence_per_90 DESC, player, team
       )::INTEGER AS place,
       player, team, gls, ast, minutes_played, influence_per_90
FROM (
    SELECT *, 90 * (gls + ast) / minutes_played AS influence_per_90
    FROM latest_players WHERE minutes_played >= 450
) QUALIFY place <= 10
"""

SQUAD_PROFILES = f"""
WITH {PLAYER_ROWS}
SELECT league, season, team, count(*) AS squad_size, count(used) AS players_used,
       sum(age * used) FILTER (age > 0) / sum(used) FILTER (age > 0) AS weighted_age,
       sum(used) FILTER (place <= 11) / sum(used) AS top_eleven_share,
       max(gls) FILTER (used > 0) / nullif(sum(gls) FILTER (used > 0), 0) AS top_scorer_share
FROM (
    SELECT *, if(minutes_played > 0, minutes_played, NULL) AS used,
           row_number() OVER (PARTITION BY league, season, team ORDER BY minutes_played DESC) place
    FROM latest_players
) GROUP BY ALL
"""

EXPECTED_GOALS_TABLE = f"""
WITH {FIXTURE_ROWS}, measured AS (
    FROM latest_views WHERE gf >= 0 AND ga >= 0 AND xg >= 0 AND xga >= 0
), worth AS (
    SELECT xg, xga,
           sum(if(a > b, 3, 1) * exp(-xg) * pow(xg, a) / gamma(a + 1)
               * exp(-xga) * pow(xga, b) / gamma(b + 1)) AS expected
    FROM (SELECT DISTINCT xg, xga FROM measured), range(31) own(a), range(31) other(b)
    WHERE a >= b GROUP BY ALL
)
SELECT league, season, team, count(*) AS played,
       3 * count(*) FILTER (gf > ga) + count(*) FILTER (gf = ga) AS points,
       sum(gf) AS goals_for, sum(ga) AS goals_against, sum(xg) AS xg_for, sum(xga) AS xg_against,
       sum(expected) AS expected_points
FROM measured JOIN worth USING (xg, xga) GROUP BY ALL
"""

FORMATION_MATCHUPS = f"""
WITH {FIXTURE_ROWS}
SELECT formation, opp_formation, count(*) AS played, {count_outcomes("gf", "ga")},
       avg(gf) AS avg_goals_for, avg(ga) AS avg_goals_against, avg(poss) AS avg_poss
FROM latest_views
WHERE gf + ga IS NOT NULL AND formation IS NOT NULL AND opp_formation IS NOT NULL GROUP BY ALL
"""

REFEREE_HOME_BIAS = f"""
WITH {FIXTURE_ROWS}
SELECT league, lower(referee) AS referee, count(*) AS played,
       {count_outcomes("gf", "ga", "home_wins draws away_wins")}, avg((gf > ga)::INTEGER) AS home_win_rate,
       any_value(league_rate) AS league_home_win_rate
FROM (
    SELECT *, avg((gf > ga)::INTEGER) OVER (PARTITION BY league) AS league_rate
    FROM latest_views WHERE gf + ga IS NOT NULL AND lower(venue) = 'home'
) WHERE referee IS NOT NULL GROUP BY ALL
"""

_SHOOT_OUT = r"^-?[0-9]{1,9}(?:\.[0-9]+)? \(([0-9]{1,9})\)$"
SHOOTOUT_RECORDS = f"""
WITH {FIXTURE_ROWS}, kicks AS (
    SELECT team, match_date,
           try_cast(regexp_extract(gf_text, '{_SHOOT_OUT}', 1) AS INTEGER) AS own,
           try_cast(regexp_extract(ga_text, '{_SHOOT_OUT}', 1) AS INTEGER) AS other
    FROM latest_views
)
SELECT team, count(*) AS shootouts, count(*) FILTER (own > other) AS won,
       {total("own")} AS scored, {total("other")} AS conceded, max(match_date) AS last_date
FROM kicks WHERE own <> other GROUP BY team
"""
