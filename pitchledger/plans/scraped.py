"""Parse, validate and deduplicate scraped fixture and player rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from pitchledger.functions.cells import (
    as_date,
    as_goals,
    as_number,
    null_to_zero,
    to_int_or_zero,
)
from pitchledger.functions.scoring import outcome
from pitchledger.functions.text import (
    cell_text,
    team_name_from_folder,
    without_country_code,
)
from pitchledger.kinds import FIXTURES
from pitchledger.operators.projection import with_pushdown_barrier
from pitchledger.operators.ranking import first_per_key, last_per_key
from pitchledger.sources.schemas import (
    FIXTURE_NUMERIC_COLUMNS,
    GOAL_COLUMNS,
    PLAYER_MEASURES,
    PLAYER_NUMERIC_COLUMNS,
)

LINE_KEY = ("file_id", "line_no")
# Sort order that determines the earliest and latest record for a key.
SOURCE_ORDER = ("scraped_at", *LINE_KEY)
# Columns that identify the scrape and team page a raw row came from.
LINEAGE_COLUMNS = (*SOURCE_ORDER, "league", "season", "folder", "team_name")

SQUAD_KEY = ("league", "season", "team")
PLAYER_KEY = (*SQUAD_KEY, "player")
# Identifies a view: a match as reported on one team's page.
VIEW_KEY = ("match_date", "team", "opponent")
MATCH_KEY = ("league", "season", "match_date", "home_team", "away_team")

QUARANTINE = "quarantine"
# Default cutoff timestamp for jobs that split the scrapes into two runs.
SUMMER_BREAK = "2022-06-15 00:00:00Z"


def deduplicate_lines(raw: DataFrame) -> DataFrame:
    """Keep one row per file and line number, removing duplicates from redelivered files."""
    return first_per_key(raw, LINE_KEY, LINE_KEY)


def scraped_before(cutoff: str) -> Column:
    """Return whether a row was scraped before the ``cutoff`` timestamp."""
    return col("scraped_at") < lit(cutoff).cast("timestamp")


def scraped_team(team_name: Column | str = "team_name") -> Column:
    """Return the source page's team from ``team_name``, falling back to the folder name."""
    return coalesce(cell_text(team_name), team_name_from_folder(cell_text("folder")))


def type_fixture_key(raw: DataFrame) -> DataFrame:
    """Parse ``match_date`` as a date and add ``team`` to fixture rows."""
    return raw.withColumns(
        {"match_date": as_date("match_date"), "team": scraped_team()}
    )


def type_player_key(raw: DataFrame) -> DataFrame:
    """Trim ``player`` and add ``team`` to player rows."""
    return raw.withColumns({"player": cell_text("player"), "team": scraped_team()})


def validate_fixtures(fixtures: DataFrame) -> DataFrame:
    """Clean ``opponent`` and add a rejection ``reason``, null for valid fixture rows."""
    opponent = without_country_code(cell_text("opponent"))
    reason = (
        when(isnull("match_date"), "bad_date")
        .when(isnull("opponent"), "no_opponent")
        .when(isnull("team"), "no_team")
        .when(col("opponent") == col("team"), "own_opponent")
    )
    cleaned = with_pushdown_barrier(
        fixtures.withColumn("opponent", opponent), *VIEW_KEY
    )
    return cleaned.withColumn("reason", reason)


def validate_players(players: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, null for valid player rows."""
    player = col("player")
    reason = (
        when(player.isNull(), "no_player")
        .when(player == "Player", "header_line")
        .when(player.contains("Squad") | player.contains("Opponent"), "total_row")
        .when(isnull("team"), "no_team")
    )
    return with_pushdown_barrier(players, "player", "team").withColumn("reason", reason)


def with_rejection_reason(raw: DataFrame, kind: str) -> DataFrame:
    """Add a rejection ``reason`` to raw fixture or player rows, leaving their values unchanged."""
    df = raw.withColumn("as_landed", struct("*"))
    if kind == FIXTURES:
        validated = validate_fixtures(type_fixture_key(df))
    else:
        validated = validate_players(type_player_key(df))
    return validated.select("as_landed.*", "reason")


def validation_status() -> Column:
    """Return the output folder for a validated row or file: 'accepted' or 'quarantine'."""
    return when(isnull("reason"), "accepted").otherwise(QUARANTINE)


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Keep the rows with no rejection ``reason`` and drop that column."""
    return validated.where(isnull("reason")).drop("reason")


def get_valid_fixtures(raw: DataFrame) -> DataFrame:
    """Return rows with a valid date and two distinct teams. Only the key columns are parsed."""
    return filter_accepted(validate_fixtures(type_fixture_key(raw)))


def get_valid_players(raw: DataFrame) -> DataFrame:
    """Return rows with a valid player and a team. Only the key columns are parsed."""
    return filter_accepted(validate_players(type_player_key(raw)))


def with_goals(df: DataFrame) -> DataFrame:
    """Parse ``gf`` and ``ga`` as numbers, null for unplayed matches or unparseable values."""
    typed = df.withColumns({name: as_goals(name) for name in GOAL_COLUMNS})
    return with_pushdown_barrier(typed, *GOAL_COLUMNS)


def measure_columns() -> dict[str, Column]:
    """Return expressions for the five player measures stored in the model."""
    return {
        name: to_int_or_zero(as_number(source_col))
        for name, source_col in PLAYER_MEASURES.items()
    }


def get_latest_views(raw: DataFrame) -> DataFrame:
    """Return the latest scrape per team and match, with typed columns and lowercase ``venue``."""
    latest = last_per_key(get_valid_fixtures(raw), VIEW_KEY, SOURCE_ORDER)
    text_cols = ("comp", "formation", "opp_formation", "referee")
    return with_goals(latest).withColumns(
        {
            **{name: as_number(name) for name in FIXTURE_NUMERIC_COLUMNS},
            **{name: cell_text(name) for name in text_cols},
            "venue": lower(cell_text("venue")),
        }
    )


def has_score() -> Column:
    """Return whether a parsed fixture row has non-null goals for both teams."""
    return isnotnull("gf") & isnotnull("ga")


def get_latest_players(raw: DataFrame) -> DataFrame:
    """Return the latest scrape of each player's season at a club, with unparseable numbers as 0."""
    latest = last_per_key(get_valid_players(raw), PLAYER_KEY, SOURCE_ORDER)
    return latest.withColumns(
        {name: null_to_zero(as_number(name)) for name in PLAYER_NUMERIC_COLUMNS}
    )


def normalize_home_away(validated: DataFrame) -> DataFrame:
    """Add home and away columns to cleaned fixtures so both teams' rows for a match agree.

    At neutral venues, the team whose name sorts first is the home team. Missing scores become 0.
    """
    typed = validated.withColumns(
        {
            **{name: to_int_or_zero(name) for name in GOAL_COLUMNS},
            **{name: cell_text(name) for name in ("comp", "round_name", "venue")},
        }
    )
    venue = lower("venue")
    is_home = (
        when(venue == "home", True)
        .when(venue == "neutral", col("team") < col("opponent"))
        .otherwise(False)
    )

    def select_by_side(if_home: str, if_away: str) -> Column:
        return when(col("home_view"), col(if_home)).otherwise(col(if_away))

    return (
        typed.withColumn("home_view", is_home)
        .withColumns(
            {
                "home_team": select_by_side("team", "opponent"),
                "away_team": select_by_side("opponent", "team"),
                "home_goals": select_by_side("gf", "ga"),
                "away_goals": select_by_side("ga", "gf"),
            }
        )
        .withColumn("home_outcome", outcome(col("home_goals"), col("away_goals")))
    )
