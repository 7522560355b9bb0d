"""Explicit schemas for the input and model tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
INSTANT = TimestampType()

# Maps each raw column to its canonical header in the source files.
FIXTURE_COLUMN_HEADERS = {
    "match_date": "date",
    "kickoff": "time",
    "comp": "comp",
    "round_name": "round",
    "day_name": "day",
    "venue": "venue",
    "result_code": "result",
    "gf": "gf",
    "ga": "ga",
    "opponent": "opponent",
    "xg": "xg",
    "xga": "xga",
    "poss": "poss",
    "attendance": "attendance",
    "captain": "captain",
    "formation": "formation",
    "opp_formation": "opp_formation",
    "referee": "referee",
    "notes": "notes",
    "team_name": "team",
    "team_url": "team_url",
}
PLAYER_COLUMN_HEADERS = {
    "player": "player",
    "nationality": "nation",
    "pos": "pos",
    "age": "age",
    "mp": "mp",
    "starts": "starts",
    "minutes_played": "min",
    "nineties": "90s",
    "gls": "gls",
    "ast": "ast",
    "g_plus_a": "g_plus_a",
    "g_minus_pk": "g_minus_pk",
    "pk": "pk",
    "pkatt": "pkatt",
    "crdy": "crdy",
    "crdr": "crdr",
    "matches_link": "matches",
    "team_name": "team",
    "team_url": "team_url",
}
GOAL_COLUMNS = ("gf", "ga")
FIXTURE_NUMERIC_COLUMNS = ("xg", "xga", "poss", "attendance")
PLAYER_NUMERIC_COLUMNS = (
    "age",
    "mp",
    "starts",
    "minutes_played",
    "nineties",
    "gls",
    "ast",
    "g_plus_a",
    "g_minus_pk",
    "pk",
    "pkatt",
    "crdy",
    "crdr",
)
# Measures present in only some player files. The tiers store them under their canonical headers.
OPTIONAL_PLAYER_NUMERIC_COLUMNS = (
    "xg",
    "npxg",
    "xag",
    "npxg_plus_xag",
    "prgc",
    "prgp",
    "prgr",
)
# Maps each player measure in the model to its source column.
PLAYER_MEASURES = {
    "goals": "gls",
    "assists": "ast",
    "matches_played": "mp",
    "yellows": "crdy",
    "reds": "crdr",
}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _raw_schema(column_headers: dict[str, str]) -> StructType:
    return _schema(
        file_id=ID,
        line_no=INT,
        league=TEXT,
        season=TEXT,
        folder=TEXT,
        scraped_at=INSTANT,
        **dict.fromkeys(column_headers, TEXT),
    )


# In dependency order. The first column of each table is its primary key.
MODEL_SCHEMAS = {
    "competitions": _schema(competition_id=ID, competition=TEXT),
    "seasons": _schema(season_id=ID, season=TEXT),
    "teams": _schema(team_id=ID, team=TEXT, competition_id=ID, season_id=ID),
    "players": _schema(
        player_id=ID, player=TEXT, pos=TEXT, nationality=TEXT, team_id=ID
    ),
    "player_stats": _schema(
        stats_id=ID, player_id=ID, **dict.fromkeys(PLAYER_MEASURES, INT)
    ),
    "football_matches": _schema(
        match_id=ID,
        match_date=DateType(),
        kickoff=TEXT,
        round_name=TEXT,
        venue=TEXT,
        home_team_id=ID,
        away_team_id=ID,
        competition_id=ID,
        season_id=ID,
    ),
    "match_results": _schema(
        result_id=ID,
        match_id=ID,
        team_id=ID,
        goals_for=INT,
        goals_against=INT,
        outcome=TEXT,
    ),
}

_PAGES_SCHEMA = _schema(
    page_id=ID, url=TEXT, league=TEXT, season=TEXT, fetched_at=INSTANT, html=TEXT
)
_FILES_SCHEMA = _schema(
    file_id=ID,
    league=TEXT,
    season=TEXT,
    folder=TEXT,
    file_name=TEXT,
    scraped_at=INSTANT,
    csv_text=TEXT,
)

SCHEMAS = {
    "site_pages": _PAGES_SCHEMA,
    "damaged_pages": _PAGES_SCHEMA,
    "team_files": _FILES_SCHEMA,
    "archive_files": _FILES_SCHEMA,
    "reserve_matches": _schema(
        match_id=ID,
        league=TEXT,
        season=TEXT,
        match_date=DateType(),
        **dict.fromkeys(
            ("home_team", "away_team", "home_formation", "away_formation"), TEXT
        ),
        home_goals=INT,
        away_goals=INT,
    ),
    "raw_fixtures": _raw_schema(FIXTURE_COLUMN_HEADERS),
    "raw_player_stats": _raw_schema(PLAYER_COLUMN_HEADERS),
    "report_requests": _schema(
        request_id=ID,
        team_names=ArrayType(TEXT),
        nationalities=ArrayType(TEXT),
        top_n=INT,
        chart_team=TEXT,
    ),
    **MODEL_SCHEMAS,
}
