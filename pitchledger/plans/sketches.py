"""Approximate aggregations using mergeable sketches, whose size does not grow with the group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from pitchledger.functions.text import cell_text
from pitchledger.plans.saved_selections import ALL

# 2^14 registers give a standard error of 0.8%, and near-exact counts for small groups.
HLL_LOG_REGISTERS = 14
PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
MONITORED_COLUMNS = ("team_name", "opponent", "comp", "formation")
FREQUENCY_THRESHOLD = 0.0075
# Tracking this many values keeps the count error below 0.1% of the total rows.
MAX_TRACKED_VALUES = 4096


def distinct_players(player_seasons: DataFrame) -> DataFrame:
    """Estimate distinct player names by nationality, per season and overall, with HLL sketches."""
    season_sketches = (
        player_seasons.where(isnotnull("nationality"))
        .groupBy("nationality", "season")
        .agg(
            count("*").alias("player_rows"),
            hll_sketch_agg(xxhash64("player"), HLL_LOG_REGISTERS).alias("names"),
        )
    )
    return (
        season_sketches.groupingSets(
            [["nationality", "season"], ["nationality"]], "nationality", "season"
        )
        .agg(
            F.sum("player_rows").alias("player_rows"),
            hll_sketch_estimate(hll_union_agg("names")).alias("distinct_players"),
        )
        .select(
            when(isnull("season"), "all").otherwise("season").alias("scope"),
            coalesce("season", lit(ALL)).alias("season"),
            "nationality",
            "player_rows",
            "distinct_players",
        )
    )


def compute_attendance_quantiles(match_views: DataFrame) -> DataFrame:
    """Estimate attendance percentiles per competition and season, using only home-team records."""
    home_matches = match_views.where(
        isnotnull("comp") & (col("attendance") > 0) & (col("venue") == "home")
    )
    quantiles = percentile_approx(
        "attendance", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return home_matches.groupBy("comp", "season").agg(
        count("*").alias("crowds"),
        *(quantiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )


def find_frequent_values(
    raw: DataFrame, min_frequency: float = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Find monitored column values with an estimated frequency >= ``min_frequency`` in one scan."""
    top_k = int(1 / min_frequency) + 1
    max_tracked = max(MAX_TRACKED_VALUES, top_k)
    top_values = raw.agg(
        count("*").alias("total_rows"),
        *(
            call_function(
                "approx_top_k", cell_text(name), lit(top_k), lit(max_tracked)
            ).alias(name)
            for name in MONITORED_COLUMNS
        ),
    )
    return (
        top_values.unpivot(
            "total_rows", list(MONITORED_COLUMNS), "column_name", "values"
        )
        .select(
            "column_name",
            inline("values").alias("cell_value", "estimated_rows"),
            "total_rows",
        )
        .where(
            isnotnull("cell_value")
            & (col("estimated_rows") >= min_frequency * col("total_rows"))
        )
    )
