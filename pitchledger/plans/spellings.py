"""Fuzzy matching of names that probably refer to the same player or club."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from pitchledger.functions.text import cell_text, folded
from pitchledger.operators.edit_join import edit_distance_join
from pitchledger.operators.ranking import first_per_key
from pitchledger.plans.scraped import (
    LINE_KEY,
    PLAYER_KEY,
    SQUAD_KEY,
    validate_fixtures,
    type_fixture_key,
    get_valid_players,
)
from pitchledger.runtime import materialize

MAX_PLAYER_EDIT_DISTANCE = 1
MAX_TEAM_EDIT_DISTANCE = 3


def find_player_name_variants(
    raw: DataFrame, max_distance: int = MAX_PLAYER_EDIT_DISTANCE
) -> DataFrame:
    """Find name pairs in each squad within ``max_distance`` edits, ignoring case and accents."""
    names = get_valid_players(raw).select(*PLAYER_KEY).distinct()
    names = materialize(names.withColumn("folded", folded("player")))
    pairs = edit_distance_join(
        names.toDF(*SQUAD_KEY, "name_a", "folded_a"),
        names.toDF(*SQUAD_KEY, "name_b", "folded_b"),
        SQUAD_KEY,
        ("folded_a", "folded_b"),
        max_distance,
    )
    return pairs.where(col("name_a") < col("name_b")).select(
        *SQUAD_KEY, "name_a", "name_b", "edits"
    )


def find_team_aliases(
    raw: DataFrame, max_distance: int = MAX_TEAM_EDIT_DISTANCE
) -> DataFrame:
    """Map opponent names that match no scraped club to the closest club in their league, if any."""
    fixtures = (
        validate_fixtures(type_fixture_key(raw))
        .where(isnotnull("match_date"))
        .select(*LINE_KEY, "league", cell_text("team_name").alias("club"), "opponent")
        .distinct()
    )
    name_counts = materialize(
        fixtures.unpivot("league", ["club", "opponent"], "role", "name")
        .where(isnotnull("name"))
        .groupBy("league", "role", "name")
        .agg(count("*").alias("lines"))
        .withColumn("folded", folded("name"))
    )
    clubs = name_counts.where(col("role") == "club")
    unmatched_names = name_counts.join(clubs, "name", "left_anti").select(
        "league", col("name").alias("spelling"), "lines", "folded"
    )
    canonical_teams = clubs.groupBy("league", col("folded").alias("folded_team")).agg(
        F.min("name").alias("team")
    )
    candidate_pairs = edit_distance_join(
        unmatched_names.select("league", "folded"),
        canonical_teams,
        ["league"],
        ("folded", "folded_team"),
        max_distance,
    )
    closest_teams = first_per_key(
        candidate_pairs, ["league", "folded"], ["edits", "team"]
    )
    return unmatched_names.join(closest_teams, ["league", "folded"], "left").select(
        "league", "spelling", "lines", "team", "edits"
    )
