"""Build the incoming rows for each model table from a batch of scraped rows.

The batch is first aggregated to one row per natural key. Partial aggregation runs before the
shuffle, so a heavily scraped club does not cause skew.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from pitchledger.functions.cells import to_int_or_zero
from pitchledger.functions.scoring import outcome, sum_measures
from pitchledger.kinds import FIXTURES, PLAYER_STATS
from pitchledger.operators.merge import generate_surrogate_key
from pitchledger.plans import natural_keys
from pitchledger.plans.scraped import (
    MATCH_KEY,
    PLAYER_KEY,
    SOURCE_ORDER,
    SQUAD_KEY,
    filter_accepted,
    validate_fixtures,
    validate_players,
    normalize_home_away,
)
from pitchledger.sources.model import ID_COLUMNS, Model
from pitchledger.sources.schemas import PLAYER_MEASURES

NAMES = "names"
# Looks up a DataFrame of the current load by name: a kind returns its aggregated rows, NAMES
# returns the scraped names, and a table name returns that table's incoming rows with their ids.
Batch = Callable[[str], DataFrame]


def extract_scraped_names(aggregated: DataFrame, kind: str) -> DataFrame:
    """Return each ``team`` and ``comp`` in the aggregated rows, with its league and season."""
    if kind == PLAYER_STATS:
        return aggregated.select(*SQUAD_KEY, lit(None).cast("string").alias("comp"))
    names = arrays_zip(
        array("home_team", "away_team").alias("team"), col("comps").alias("comp")
    )
    return aggregated.select("league", "season", inline(names))


def condensed_fixtures(cleaned: DataFrame) -> DataFrame:
    """Aggregate each match to its ``first`` view, preferring the home view, and ``last`` score.

    Rejected rows are grouped separately by ``reason``, with their opponent and competition nulled.
    """
    is_valid = isnull("reason")
    views = normalize_home_away(validate_fixtures(cleaned)).withColumns(
        {
            "away_view": ~col("home_view"),
            "home_team": when(is_valid, col("home_team")).otherwise(col("team")),
            **{name: when(is_valid, col(name)) for name in ("away_team", "comp")},
        }
    )
    attributes = struct(
        "away_view", *SOURCE_ORDER, "kickoff", "round_name", "venue", "comp"
    )
    score = struct(*SOURCE_ORDER, "home_goals", "away_goals")
    matches = views.groupBy(*MATCH_KEY, "reason").agg(
        count("*").alias("scraped_rows"),
        F.min(attributes).dropFields("away_view", *SOURCE_ORDER).alias("first"),
        F.max(score).dropFields(*SOURCE_ORDER).alias("last"),
        collect_set("comp").alias("comps"),
    )
    return _with_surrogate_key(matches, *MATCH_KEY, "reason")


def condensed_players(cleaned: DataFrame) -> DataFrame:
    """Aggregate each player to the ``first`` attributes and ``last`` measures scraped.

    Rejected rows are grouped separately by ``reason``.
    """
    measures = [
        to_int_or_zero(source_col).alias(name)
        for name, source_col in PLAYER_MEASURES.items()
    ]
    attributes = struct(*SOURCE_ORDER, "pos", "nationality")
    rows_by_player = validate_players(cleaned).groupBy(*PLAYER_KEY, "reason")
    players = rows_by_player.agg(
        count("*").alias("scraped_rows"),
        F.min(attributes).dropFields(*SOURCE_ORDER).alias("first"),
        F.max(struct(*SOURCE_ORDER, *measures)).dropFields(*SOURCE_ORDER).alias("last"),
    )
    return _with_surrogate_key(players, *PLAYER_KEY, "reason")


def count_rejected_rows(aggregated: DataFrame) -> DataFrame:
    """Count the rejected scraped rows per league, season and ``reason``."""
    rejected = aggregated.where(isnotnull("reason"))
    return rejected.groupBy("league", "season", "reason").agg(
        *sum_measures("scraped_rows")
    )


def _get_id_lookup(batch: Batch, table: str) -> DataFrame:
    return batch(table).select(*LOAD_RULES[table].key, ID_COLUMNS[table])


def _with_surrogate_key(df: DataFrame, *key: str) -> DataFrame:
    return df.withColumn("serial", generate_surrogate_key(key))


def _build_competitions(batch: Batch) -> DataFrame:
    competitions = batch(NAMES).select(
        explode(array("league", "comp")).alias("competition")
    )
    return _with_surrogate_key(competitions.dropna().distinct(), "competition")


def _build_seasons(batch: Batch) -> DataFrame:
    return _with_surrogate_key(batch(NAMES).select("season").distinct(), "season")


def _teams(batch: Batch) -> DataFrame:
    teams = _with_surrogate_key(
        batch(NAMES).select(*SQUAD_KEY).dropna().distinct(), *SQUAD_KEY
    )
    leagues = _get_id_lookup(batch, "competitions").withColumnRenamed(
        "competition", "league"
    )
    return teams.join(leagues, "league").join(
        _get_id_lookup(batch, "seasons"), "season"
    )


def _players(batch: Batch) -> DataFrame:
    players = filter_accepted(batch(PLAYER_STATS)).join(
        _get_id_lookup(batch, "teams"), list(SQUAD_KEY)
    )
    attributes = ("first.pos", "first.nationality")
    return players.select(*PLAYER_KEY, "serial", "team_id", *attributes, "last")


def _build_player_stats(batch: Batch) -> DataFrame:
    return batch("players").select(*PLAYER_KEY, "serial", "player_id", "last.*")


def _build_matches(batch: Batch) -> DataFrame:
    matches = filter_accepted(batch(FIXTURES)).select(
        *MATCH_KEY,
        "serial",
        "first.kickoff",
        "first.round_name",
        "first.venue",
        coalesce("first.comp", "league").alias("competition"),
        "last",
    )
    for side in ("home_team", "away_team"):
        teams = _get_id_lookup(batch, "teams").withColumnsRenamed(
            {"team": side, "team_id": f"{side}_id"}
        )
        matches = matches.join(teams, ["league", "season", side])
    matches = matches.join(_get_id_lookup(batch, "competitions"), "competition")
    return matches.join(_get_id_lookup(batch, "seasons"), "season")


def _results(batch: Batch) -> DataFrame:
    """Build two result rows per match, one for each team."""

    def build_result(side: str, opponent_side: str) -> Column:
        scored = col(f"last.{side}_goals")
        conceded = col(f"last.{opponent_side}_goals")
        return struct(
            (2 * col("serial") + int(side == "away")).alias("serial"),
            col(f"{side}_team").alias("team"),
            col(f"{side}_team_id").alias("team_id"),
            scored.alias("goals_for"),
            conceded.alias("goals_against"),
            outcome(scored, conceded).alias("outcome"),
        )

    team_results = inline(
        array(build_result("home", "away"), build_result("away", "home"))
    )
    return batch("football_matches").select(*MATCH_KEY, "match_id", team_results)


@dataclass(frozen=True)
class LoadRule:
    """Load configuration for one table.

    ``stored`` returns the existing rows with their natural ``key``, given a model and the keyed
    teams in scope. ``incoming`` returns the batch's row for each key. If the key already exists,
    the incoming row is written only when ``overwrite`` is set (an upsert), and its ``inherited``
    columns take the stored values. ``owner`` is the parent table, whose key is part of this key.
    """

    key: tuple[str, ...]
    stored: Callable[[Model, DataFrame | None], DataFrame]
    incoming: Callable[[Batch], DataFrame]
    overwrite: bool = False
    inherited: tuple[str, ...] = ()
    owner: str | None = None

    @property
    def short_key(self) -> tuple[str, ...]:
        """The key with the parent table's natural key columns replaced by its id column."""
        if self.owner is None:
            return self.key
        child_columns = (
            name for name in self.key if name not in LOAD_RULES[self.owner].key
        )
        return (ID_COLUMNS[self.owner], *child_columns)


# In dependency order.
LOAD_RULES = {
    "competitions": LoadRule(
        ("competition",), lambda model, _: model.competitions, _build_competitions
    ),
    "seasons": LoadRule(("season",), lambda model, _: model.seasons, _build_seasons),
    "teams": LoadRule(SQUAD_KEY, lambda _, teams: teams, _teams),
    "players": LoadRule(PLAYER_KEY, natural_keys.keyed_players, _players),
    "football_matches": LoadRule(
        MATCH_KEY,
        natural_keys.keyed_matches,
        _build_matches,
        # A stored match may reference the later of two duplicate teams; its results must too.
        inherited=("home_team_id", "away_team_id"),
    ),
    "player_stats": LoadRule(
        PLAYER_KEY,
        natural_keys.keyed_player_stats,
        _build_player_stats,
        overwrite=True,
        owner="players",
    ),
    "match_results": LoadRule(
        (*MATCH_KEY, "team"),
        natural_keys.keyed_results,
        _results,
        overwrite=True,
        owner="football_matches",
    ),
}
