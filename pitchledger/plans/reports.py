"""Dashboard reports.

Players and teams are grouped by name, so a club's totals span seasons and competitions, and a
transferred player appears once per club. Ties are broken by name.

Results are pre-aggregated by team id before joining to names, which reduces the join input. Player
stats have about one row per player, so they are joined without pre-aggregation.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    try_divide,
)

from pitchledger.functions.bit_sets import bit_mask, count_set_bits, word_index
from pitchledger.functions.scoring import (
    DRAW,
    LOSS,
    WIN,
    YELLOWS_PER_RED,
    points,
    sum_measures,
)
from pitchledger.operators.ranking import max_per_key_with_ties, first_per_key
from pitchledger.runtime import cached
from pitchledger.sources.model import Model
from pitchledger.sources.schemas import PLAYER_MEASURES

DEFAULT_TOP_N = 10
GOALS = ("goals_for", "goals_against")
OUTCOME_COUNTS = {"wins": WIN, "draws": DRAW, "losses": LOSS}
STANDINGS_ORDER = ("points", "goal_diff", "goals_for")
STANDINGS_COLUMNS = (
    "points",
    "goals_for",
    "goals_against",
    "goal_diff",
    "matches_played",
    "wins",
    "draws",
    "losses",
)


@dataclass(frozen=True)
class Selection:
    """A dashboard user's filters. An empty list selects everything.

    ``nationalities`` filters only player reports, and ``competition`` only match result reports.
    """

    teams: Sequence[str] = ()
    nationalities: Sequence[str] = ()
    seasons: Sequence[str] = ()
    competition: str | None = None
    top_n: int = DEFAULT_TOP_N


SELECT_ALL = Selection()


def matches_selection(column: str, values: Sequence[str]) -> Column:
    """Return whether the column's value is in ``values``; always true if ``values`` is empty."""
    return col(column).isin(*values) if values else lit(True)


def goal_contributions() -> Column:
    """Return a player's goals plus assists."""
    return col("goals") + col("assists")


def discipline_score() -> Column:
    """Return a player's card total in yellow-card equivalents."""
    return col("yellows") + YELLOWS_PER_RED * col("reds")


def aggregate_player_stats(model: Model) -> DataFrame:
    """Sum player stats by player id."""
    return model.player_stats.groupBy("player_id").agg(*sum_measures(*PLAYER_MEASURES))


def aggregate_results(results: DataFrame, *group_cols: str) -> DataFrame:
    """Pre-aggregate results by ``group_cols`` for ``compute_standings_totals``.

    Match ids are encoded as bit sets.
    """
    outcome = col("outcome")
    return results.groupBy(*group_cols, word_index("match_id")).agg(
        bit_or(bit_mask("match_id")).alias("matches"),
        *sum_measures(*GOALS),
        *(
            count_if(outcome == label).alias(name)
            for name, label in OUTCOME_COUNTS.items()
        ),
    )


def compute_standings_totals(partial_totals: DataFrame, *group_cols: str) -> DataFrame:
    """Return one standings row per group. Points come from the stored outcome, not the goals."""
    sums = sum_measures(*GOALS, *OUTCOME_COUNTS)
    return (
        partial_totals.groupBy(*group_cols, "word")
        .agg(bit_or("matches").alias("matches"), *sums)
        .groupBy(*group_cols)
        .agg(count_set_bits("matches").alias("matches_played"), *sums)
        .withColumns(
            {
                "points": points(col("wins"), col("draws")),
                "goal_diff": col("goals_for") - col("goals_against"),
            }
        )
        .select(*group_cols, *STANDINGS_COLUMNS)
    )


def get_top_scorer_per_team(player_goals: DataFrame, *team_key: str) -> DataFrame:
    """Return each team's top scorer, breaking ties by ascending player name."""
    top_scorers = first_per_key(player_goals, team_key, [desc("goals"), "player"])
    return top_scorers.select(*team_key, "player", "goals")


class Dashboard:
    """Builds the reports for a model and selection, each as a lazy DataFrame."""

    def __init__(self, model: Model, selection: Selection = SELECT_ALL):
        self.model = model
        self.selection = selection

    @cached_property
    def _teams(self) -> DataFrame:
        teams = self.model.teams.where(matches_selection("team", self.selection.teams))
        if self.selection.seasons:
            seasons = self.model.seasons.where(
                matches_selection("season", self.selection.seasons)
            )
            teams = teams.join(seasons, "season_id", "left_semi")
        return teams.select("team_id", "team")

    @cached_property
    def _players(self) -> DataFrame:
        return self.model.players.where(
            matches_selection("nationality", self.selection.nationalities)
        )

    @cached_property
    def _results(self) -> DataFrame:
        results = self.model.match_results
        competition = self.selection.competition
        if competition is None:
            return results
        competitions = self.model.competitions.where(col("competition") == competition)
        matches = self.model.football_matches.join(
            competitions, "competition_id", "left_semi"
        )
        return results.join(matches, "match_id", "left_semi")

    @cached_property
    def stats(self) -> DataFrame:
        """Stats rows for the selected players, joined to player and team attributes."""
        players = self._players.join(self._teams, "team_id")
        return self.model.player_stats.join(players, "player_id")

    @cached_property
    def player_totals(self) -> DataFrame:
        """All measures summed by player and team."""
        return self.stats.groupBy("player", "team").agg(*sum_measures(*PLAYER_MEASURES))

    @cached_property
    def nationality_counts(self) -> DataFrame:
        """The unsorted nationality distribution."""
        players = self._players.where(isnotnull("nationality"))
        counts_by_team_id = (
            players.groupBy("team_id", "nationality")
            .count()
            .join(self._teams, "team_id")
        )
        return counts_by_team_id.groupBy("team", "nationality").agg(
            *sum_measures("count")
        )

    @cached_property
    def team_totals(self) -> DataFrame:
        """The unsorted league table."""
        partial_totals = aggregate_results(self._results, "team_id")
        return compute_standings_totals(
            partial_totals.join(self._teams, "team_id"), "team"
        )

    @cached_property
    def _team_goals(self) -> DataFrame:
        goals_by_team_id = self._results.groupBy("team_id").agg(*sum_measures(*GOALS))
        return (
            goals_by_team_id.join(self._teams, "team_id")
            .groupBy("team")
            .agg(*sum_measures(*GOALS))
        )

    @contextmanager
    def sharing_totals(self) -> Iterator[None]:
        """Cache player and team totals in this context so shared joins and aggregates run once."""
        self._team_goals = self.team_totals.select("team", *GOALS)
        with cached(self.player_totals), cached(self.team_totals):
            yield

    def _top_players(self, *measures: Column | str, by: str) -> DataFrame:
        players = self.player_totals.select("player", "team", *measures)
        return players.orderBy(desc(by), "player", "team").limit(self.selection.top_n)

    def top_scorers(self) -> DataFrame:
        """Return the players with the most goals."""
        return self._top_players("goals", by="goals")

    def most_decisive(self) -> DataFrame:
        """Return the players with the most combined goals and assists."""
        return self._top_players(
            "goals", "assists", goal_contributions().alias("influence"), by="influence"
        )

    def most_disciplined(self) -> DataFrame:
        """Return the players with the highest weighted card totals."""
        score = discipline_score().alias("discipline_score")
        return self._top_players("yellows", "reds", score, by="discipline_score")

    def top_scorer_per_team(self) -> DataFrame:
        """Return exactly one top scorer per team."""
        return get_top_scorer_per_team(self.player_totals, "team").orderBy(
            desc("goals"), "team"
        )

    def top_scorers_per_team_with_ties(self) -> DataFrame:
        """Return each team's top scorers, including ties."""
        goals = self.player_totals.select("team", "player", "goals")
        top_scorers = max_per_key_with_ties(goals, ["team"], ["goals"])
        return top_scorers.orderBy(desc("goals"), "team", "player")

    def nationality_distribution(self) -> DataFrame:
        """Count player rows per team and non-null nationality."""
        return self.nationality_counts.orderBy("team", desc("count"), "nationality")

    def league_table(self) -> DataFrame:
        """Return points, goals and results per team, in standings order."""
        return self.team_totals.orderBy(*map(desc, STANDINGS_ORDER), "team")

    def total_goals_per_team(self) -> DataFrame:
        """Return goals scored and conceded per team."""
        return self._team_goals.select(
            "team",
            col("goals_for").alias("total_goals_for"),
            col("goals_against").alias("total_goals_against"),
        ).orderBy(desc("total_goals_for"), "team")

    def avg_goals_per_match(self) -> DataFrame:
        """Return goals scored and conceded per distinct match, rounded to four decimal places."""

        def avg_per_match(goals_col: str) -> Column:
            return F.round(try_divide(goals_col, "matches_played"), 4)

        return self.team_totals.select(
            "team",
            avg_per_match("goals_for").alias("avg_scored_per_match"),
            avg_per_match("goals_against").alias("avg_conceded_per_match"),
            col("goals_for").alias("total_goals_for"),
            col("goals_against").alias("total_goals_against"),
            "matches_played",
        ).orderBy(desc("avg_scored_per_match"), "team")

    def best_defense(self) -> DataFrame:
        """Return all selected teams, ordered by fewest goals conceded."""
        conceded = self._team_goals.select(
            "team", col("goals_against").alias("goals_conceded")
        )
        return conceded.orderBy("goals_conceded", "team")

    def matches_played_per_team(self) -> DataFrame:
        """Count the distinct matches with a result for each team."""
        match_counts = self.team_totals.select("team", "matches_played")
        return match_counts.orderBy(desc("matches_played"), "team")

    def list_teams(self) -> DataFrame:
        """Return all stored teams, ignoring the selection."""
        return self.model.teams.select("team_id", "team").orderBy("team", "team_id")

    def list_nationalities(self) -> DataFrame:
        """Return all distinct non-null nationalities, ignoring the selection."""
        return (
            self.model.players.select("nationality")
            .where(isnotnull("nationality"))
            .distinct()
        )

    def player_count(self) -> DataFrame:
        """Count all stored player rows, ignoring the selection."""
        return self.model.players.agg(count("*").alias("cnt"))
