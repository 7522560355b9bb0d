"""Scoring rules for match outcomes, league points and outcome probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    sequence,
    struct,
    when,
)

# Outcome labels as stored in the data model.
WIN = "Victoire"
DRAW = "Nul"
LOSS = "Défaite"

POINTS_PER_WIN = 3
YELLOWS_PER_RED = 3
# Maximum goals per team when summing scoreline probabilities.
MAX_GOALS = 30


def outcome(goals_for: Column, goals_against: Column) -> Column:
    """Return the outcome label for a score, or null if either goal count is null."""
    return (
        when(goals_for > goals_against, WIN)
        .when(goals_for == goals_against, DRAW)
        .when(goals_for < goals_against, LOSS)
    )


def points(wins: Column, draws: Column) -> Column:
    """Compute league points from win and draw counts."""
    return POINTS_PER_WIN * wins + draws


def match_points(goals_for: Column, goals_against: Column) -> Column:
    """Compute league points for a single match."""
    return points(
        (goals_for > goals_against).cast("int"),
        (goals_for == goals_against).cast("int"),
    )


def count_outcomes(
    goals_for: str,
    goals_against: str,
    aliases: tuple[str, str, str] = ("wins", "draws", "losses"),
) -> list[Column]:
    """Return aggregates that count a group's wins, draws and losses from match scores."""
    scored = col(goals_for)
    conceded = col(goals_against)
    conditions = (scored > conceded, scored == conceded, scored < conceded)
    return [
        count_if(cond).alias(name)
        for cond, name in zip(conditions, aliases, strict=True)
    ]


def sum_measures(*measures: str) -> list[Column]:
    """Return a sum aggregate for each measure, keeping its name and treating null as 0."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in measures]


def win_draw_probabilities(mean_for: Column, mean_against: Column) -> Column:
    """Return a struct of ``win`` and ``draw`` probabilities for independent Poisson goal counts."""

    def build_state(pmf_for, pmf_against, prob_fewer_against, win, draw) -> Column:
        return struct(
            pmf_for.alias("exactly_for"),
            pmf_against.alias("exactly_against"),
            prob_fewer_against.alias("fewer_against"),
            win.alias("win"),
            draw.alias("draw"),
        )

    def update_state(acc: Column, goals: Column) -> Column:
        return build_state(
            acc.exactly_for * mean_for / goals,
            acc.exactly_against * mean_against / goals,
            acc.fewer_against + acc.exactly_against,
            acc.win + acc.exactly_for * acc.fewer_against,
            acc.draw + acc.exactly_for * acc.exactly_against,
        )

    zero = lit(0.0)
    return aggregate(
        sequence(lit(1), lit(MAX_GOALS + 1)),
        build_state(exp(-mean_for), exp(-mean_against), zero, zero, zero),
        update_state,
        lambda acc: struct(acc.win.alias("win"), acc.draw.alias("draw")),
    )
