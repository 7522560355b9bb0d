"""Result streaks and pre-match team form."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    datediff,
    desc,
    element_at,
    floor,
    greatest,
    isnotnull,
    last,
    length,
    lit,
    octet_length,
    right,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from pitchledger.functions.scoring import match_points
from pitchledger.operators.ranking import top_per_key
from pitchledger.operators.skew import ROWS_PER_TASK, with_range_partition_id
from pitchledger.plans.played import to_team_appearances, explode_sides
from pitchledger.runtime import materialize

FORM_MATCHES = 5
FORM_MEASURES = ("points", "goals_for", "goals_against")
# Maps each streak type to a regex for the results that end it.
STREAK_BREAK_PATTERNS = {
    "longest_wins": "[DL]",
    "longest_unbeaten": "L",
    "longest_losses": "[WD]",
}


def _summarize_streaks(results_col: str, break_pattern: str) -> Column:
    """Return a chunk's opening, closing and longest streak lengths, and whether it is unbroken."""
    lengths = transform(
        split(results_col, break_pattern),
        lambda streak: octet_length(streak).cast("long"),
    )
    return struct(
        element_at(lengths, 1).alias("opening"),
        element_at(lengths, -1).alias("closing"),
        array_max(lengths).alias("longest"),
        (size(lengths) == 1).alias("unbroken"),
    )


def _longest_streak(summaries: Column) -> Column:
    """Return the length of the longest streak, which may span several consecutive chunks."""

    def merge_chunk(acc: Column, chunk: Column) -> Column:
        merged_length = acc.current + chunk.opening
        return struct(
            when(chunk.unbroken, merged_length)
            .otherwise(chunk.closing)
            .alias("current"),
            greatest(acc.longest, merged_length, chunk.longest).alias("longest"),
        )

    zero = lit(0).cast("long")
    initial = struct(zero.alias("current"), zero.alias("longest"))
    return aggregate(summaries, initial, merge_chunk, lambda acc: acc.longest)


def compute_team_streaks(played_matches: DataFrame) -> DataFrame:
    """Compute each team's longest winning, unbeaten and losing streaks, and its recent form.

    Range partitioning spreads even the longest team history over tasks, which split it into chunks
    of bounded size. Each chunk is reduced to a small summary, and only those are merged per team.
    """
    margin = col("goals_for") - col("goals_against")
    outcome = when(margin > 0, "W").when(margin == 0, "D").otherwise("L")
    result = struct("match_date", "match_id", "letter")
    results = to_team_appearances(played_matches).select(
        "team", "match_date", "match_id", outcome.alias("letter")
    )
    window = Window.partitionBy("team", "stretch").orderBy("match_date", "match_id")
    chunks = (
        with_range_partition_id(results, "team", "match_date", "match_id")
        .withColumn("piece", floor(row_number().over(window) / ROWS_PER_TASK))
        .groupBy("team", "stretch", "piece")
        .agg(array_join(sort_array(collect_list(result)).letter, "").alias("letters"))
    )
    summary = struct(
        "stretch",
        "piece",
        right("letters", lit(FORM_MATCHES)).alias("form"),
        *(
            _summarize_streaks("letters", pattern).alias(name)
            for name, pattern in STREAK_BREAK_PATTERNS.items()
        ),
    )
    team_summaries = chunks.groupBy("team").agg(
        F.sum(length("letters")).alias("played"),
        sort_array(collect_list(summary)).alias("stretches"),
    )
    return team_summaries.select(
        "team",
        "played",
        *(
            _longest_streak(col("stretches")[name]).alias(name)
            for name in STREAK_BREAK_PATTERNS
        ),
        right(array_join("stretches.form", ""), lit(FORM_MATCHES)).alias("form"),
    )


def _compute_team_form(timeline: DataFrame) -> DataFrame:
    """Return the timeline rows with a null ``result``, adding the team's form before that date."""
    is_result = isnotnull("result")
    # Any number of other rows can fall between two results, so collect recent results over result
    # rows only and then forward-fill them. Within a day, non-result rows sort before results.
    results_window = Window.partitionBy("team").orderBy(
        ~is_result, "match_date", "match_id"
    )
    timeline_window = Window.partitionBy("team").orderBy(
        "match_date", is_result, "match_id"
    )
    recent_results = collect_list("result").over(
        results_window.rowsBetween(1 - FORM_MATCHES, 0)
    )
    forward_filled = last("recent", True).over(
        timeline_window.rowsBetween(Window.unboundedPreceding, 0)
    )

    def sum_history(measure: str) -> Column:
        values = col("history")[measure]
        return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)

    return (
        timeline.withColumn("recent", when(is_result, recent_results))
        .withColumn("history", coalesce(forward_filled, array()))
        .where(~is_result)
        .select(
            *timeline.drop("result").columns,
            size("history").alias("form_matches"),
            *(sum_history(name).alias(f"form_{name}") for name in FORM_MEASURES),
            datediff("match_date", array_max("history.match_date")).alias("rest_days"),
        )
    )


def build_prematch_features(matches: DataFrame, played_matches: DataFrame) -> DataFrame:
    """Build form features for both teams in every match, using results before the match date.

    Only the last few results matter, so each team's window holds a bounded number of rows per day.
    """
    team_day_key = ["team", "match_date"]
    sides = materialize(
        explode_sides(matches).select(*team_day_key, "match_id", "side")
    )
    results = (
        to_team_appearances(played_matches)
        .withColumn("points", match_points(col("goals_for"), col("goals_against")))
        .select(
            *team_day_key,
            "match_id",
            struct("match_date", *FORM_MEASURES).alias("result"),
        )
    )
    latest = top_per_key(results, team_day_key, [desc("match_id")], FORM_MATCHES).drop(
        "place"
    )
    timeline = latest.unionByName(
        sides.select(*team_day_key).distinct(), allowMissingColumns=True
    )
    form = _compute_team_form(timeline).drop("match_id")
    return sides.join(form, team_day_key).select(
        "match_id", "side", "team", *form.drop(*team_day_key).columns
    )
