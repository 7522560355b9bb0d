"""Expected goals, formation, referee and shoot-out reports from each team's latest match views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, least, lower

from pitchledger.functions.cells import as_shoot_out_goals
from pitchledger.functions.scoring import (
    match_points,
    points,
    count_outcomes,
    sum_measures,
    win_draw_probabilities,
)
from pitchledger.operators.ranking import last_per_key
from pitchledger.operators.skew import salted_join
from pitchledger.plans.scraped import (
    SOURCE_ORDER,
    SQUAD_KEY,
    VIEW_KEY,
    has_score,
    get_valid_fixtures,
)


def build_expected_goals_table(match_views: DataFrame) -> DataFrame:
    """Compare each team's actual goals and points with its expected goals (xG) and points."""
    source_columns = {
        "goals_for": "gf",
        "goals_against": "ga",
        "xg_for": "xg",
        "xg_against": "xga",
    }
    valid_views = match_views.dropna(subset=list(source_columns.values())).where(
        least(*source_columns.values()) >= 0
    )
    return (
        valid_views.withColumn("chances", win_draw_probabilities(col("xg"), col("xga")))
        .groupBy(*SQUAD_KEY)
        .agg(
            count("*").alias("played"),
            F.sum(match_points(col("gf"), col("ga"))).alias("points"),
            *(F.sum(column).alias(name) for name, column in source_columns.items()),
            F.sum(points(col("chances.win"), col("chances.draw"))).alias(
                "expected_points"
            ),
        )
    )


def compute_formation_matchups(match_views: DataFrame) -> DataFrame:
    """Aggregate results by formation and opposing formation."""
    return (
        match_views.where(has_score())
        .dropna(subset=["formation", "opp_formation"])
        .groupBy("formation", "opp_formation")
        .agg(
            count("*").alias("played"),
            *count_outcomes("gf", "ga"),
            avg("gf").alias("avg_goals_for"),
            avg("ga").alias("avg_goals_against"),
            avg("poss").alias("avg_poss"),
        )
    )


def compute_referee_home_bias(match_views: DataFrame) -> DataFrame:
    """Compute the home win rate for each referee alongside the league-wide rate."""
    referee_totals = (
        match_views.where(has_score() & (col("venue") == "home"))
        .groupBy("league", lower("referee").alias("referee"))
        .agg(
            count("*").alias("played"),
            *count_outcomes("gf", "ga", ("home_wins", "draws", "away_wins")),
        )
    )
    league_rates = referee_totals.groupBy("league").agg(
        (F.sum("home_wins") / F.sum("played")).alias("league_home_win_rate")
    )
    referee_rates = referee_totals.where(isnotnull("referee")).withColumn(
        "home_win_rate", col("home_wins") / col("played")
    )
    return salted_join(referee_rates, league_rates, ["league"], ["referee"])


def compute_shootout_records(raw: DataFrame) -> DataFrame:
    """Summarize each team's penalty shoot-outs, which all other reports count as draws."""
    shootout_columns = {
        "scored": as_shoot_out_goals("gf"),
        "conceded": as_shoot_out_goals("ga"),
    }
    return (
        last_per_key(get_valid_fixtures(raw), VIEW_KEY, SOURCE_ORDER)
        .withColumns(shootout_columns)
        .where(col("scored") != col("conceded"))
        .groupBy("team")
        .agg(
            count("*").alias("shootouts"),
            count_if(col("scored") > col("conceded")).alias("won"),
            *sum_measures(*shootout_columns),
            F.max("match_date").alias("last_date"),
        )
    )
