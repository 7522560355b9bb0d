"""Shared SQL expressions and CTEs used to build the jobs' DuckDB queries."""

SOURCE_ORDER = "scraped_at, file_id, line_no"
NEWEST_FIRST = "scraped_at DESC, file_id DESC, line_no DESC"
PLAYER_NUMBERS = "age mp starts minutes_played nineties gls ast g_plus_a g_minus_pk pk pkatt crdy crdr".split()


def text(cell: str) -> str:
    """Return SQL that trims whitespace and converts blank values to null."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"nullif(regexp_replace({cell}, '^{whitespace}|{whitespace}$', '', 'g'), '')"


def _parse_number(expr: str) -> str:
    pattern = r"-?[0-9]{1,9}(\.[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def number(cell: str) -> str:
    """Return SQL that parses a number (null if invalid)."""
    return _parse_number(text(cell))


def goals(cell: str) -> str:
    """Return SQL that parses a goal count, ignoring any shoot-out score (null if invalid)."""
    return _parse_number(rf"regexp_replace({text(cell)}, ' \([0-9]+\)$', '')")


def to_int_or_zero(expr: str) -> str:
    """Return SQL that truncates a number to an integer, treating null as 0."""
    return f"trunc(coalesce({expr}, 0))::INTEGER"


def day(cell: str) -> str:
    """Return SQL that parses a YYYY-MM-DD date (null if invalid)."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    expr = text(cell)
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DATE) END"


def kickoff(cell: str) -> str:
    """Return SQL that extracts the leading time of day as HH:MM:00 (null if invalid)."""
    time_prefix = f"regexp_extract({text(cell)}, '^([01]?[0-9]|2[0-3]):[0-5][0-9]')"
    return f"(lpad(nullif({time_prefix}, ''), 5, '0') || ':00')"


def outcome(scored: str, conceded: str) -> str:
    """Return SQL that maps a score to its stored outcome label."""
    return f"['Défaite', 'Nul', 'Victoire'][sign({scored}::BIGINT - {conceded}) + 2]"


def total(expr: str) -> str:
    """Return SQL that sums an expression, treating null as 0."""
    return f"coalesce(sum({expr}), 0)::BIGINT"


def count_outcomes(
    scored: str, conceded: str, aliases: str = "wins draws losses"
) -> str:
    """Return SQL aggregates that count wins, draws and losses from the scores."""
    cases = zip(">=<", aliases.split(), strict=True)
    return ", ".join(
        f"count(*) FILTER ({scored} {op} {conceded}) AS {alias}" for op, alias in cases
    )


TEAM = f"coalesce({text('team_name')}, replace({text('folder')}, '_', ' '))"
OPPONENT = f"regexp_replace({text('opponent')}, '^[a-z]{{2,3}} ', '')"
IS_PLAYER = (
    "player <> 'Player' AND player NOT LIKE '%Squad%' AND player NOT LIKE '%Opponent%'"
)

FIXTURE_ROWS = f"""
fixture_lines AS (
    SELECT DISTINCT file_id, line_no, league, season, scraped_at, {TEAM} AS team,
           {text("team_name")} AS club, {OPPONENT} AS opponent,
           {day("match_date")} AS match_date, {kickoff("kickoff")} AS kickoff,
           {text("comp")} AS comp, {text("round_name")} AS round_name, {text("venue")} AS venue,
           {goals("gf")} AS gf, {goals("ga")} AS ga, {number("xg")} AS xg, {number("xga")} AS xga,
           {number("poss")} AS poss, {number("attendance")} AS attendance,
           {text("formation")} AS formation, {text("opp_formation")} AS opp_formation,
           {text("referee")} AS referee, {text("gf")} AS gf_text, {text("ga")} AS ga_text
    FROM raw_fixtures
), usable_fixtures AS (
    FROM fixture_lines WHERE match_date IS NOT NULL AND team <> opponent
), latest_views AS (
    FROM usable_fixtures
    QUALIFY row_number() OVER (PARTITION BY match_date, team, opponent ORDER BY {NEWEST_FIRST}) = 1
), oriented AS (
    SELECT *,
           CASE lower(venue) WHEN 'home' THEN true WHEN 'neutral' THEN team < opponent
                ELSE false END AS home_view,
           if(home_view, team, opponent) AS home_team, if(home_view, opponent, team) AS away_team,
           {to_int_or_zero("if(home_view, gf, ga)")} AS home_goals,
           {to_int_or_zero("if(home_view, ga, gf)")} AS away_goals
    FROM usable_fixtures
)"""

PLAYER_ROWS = f"""
player_lines AS (
    SELECT DISTINCT file_id, line_no, league, season, {TEAM} AS team, {text("player")} AS player,
           {text("nationality")} AS nationality, {text("pos")} AS pos,
           {", ".join(f"coalesce({number(column)}, 0) AS {column}" for column in PLAYER_NUMBERS)},
           scraped_at, folder
    FROM raw_player_stats
), usable_players AS (
    FROM player_lines WHERE team IS NOT NULL AND {IS_PLAYER}
), latest_players AS (
    SELECT *, {to_int_or_zero("gls")} AS goals, {to_int_or_zero("ast")} AS assists, {to_int_or_zero("mp")} AS matches_played,
           {to_int_or_zero("crdy")} AS yellows, {to_int_or_zero("crdr")} AS reds
    FROM usable_players
    QUALIFY row_number() OVER (
        PARTITION BY league, season, team, player ORDER BY {NEWEST_FIRST}) = 1
)"""

PLAYED = """
named_matches AS (
    SELECT m.*, h.team AS home_team, a.team AS away_team
    FROM football_matches m
    JOIN teams h ON h.team_id = m.home_team_id
    JOIN teams a ON a.team_id = m.away_team_id
), current_results AS (
    FROM match_results
    QUALIFY result_id = max(result_id) OVER (PARTITION BY match_id, team_id)
), played AS (
    SELECT m.*, r.goals_for AS home_goals, r.goals_against AS away_goals
    FROM named_matches m
    JOIN current_results r ON r.match_id = m.match_id AND r.team_id = m.home_team_id
    WHERE home_team <> away_team AND r.goals_for IS NOT NULL AND r.goals_against IS NOT NULL
    QUALIFY m.match_id = max(m.match_id) OVER (PARTITION BY match_date, home_team, away_team)
), appearances AS (
    SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS earned
    FROM (
        SELECT *, 'home' AS side, home_team AS team, away_team AS opponent,
               home_goals::BIGINT AS gf, away_goals::BIGINT AS ga
        FROM played
        UNION ALL
        SELECT *, 'away', away_team, home_team, away_goals, home_goals FROM played
    )
)"""

STANDINGS_AGGREGATES = f"""
    3 * count(*) FILTER (outcome = 'Victoire') + count(*) FILTER (outcome = 'Nul') AS points,
    {total("goals_for")} AS goals_for, {total("goals_against")} AS goals_against,
    {total("goals_for")} - {total("goals_against")} AS goal_diff,
    count(DISTINCT match_id) AS matches_played,
    count(*) FILTER (outcome = 'Victoire') AS wins, count(*) FILTER (outcome = 'Nul') AS draws,
    count(*) FILTER (outcome = 'Défaite') AS losses"""
STANDINGS_ORDER = "points DESC, goal_diff DESC, goals_for DESC, team"
