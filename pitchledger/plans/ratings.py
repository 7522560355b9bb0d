"""Schedule-adjusted ratings and the pools of teams within which they are comparable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from pitchledger.functions.scoring import count_outcomes, sum_measures
from pitchledger.operators.components import connected_components
from pitchledger.operators.linear_system import solve
from pitchledger.operators.merge import generate_surrogate_key
from pitchledger.operators.skew import salted_join
from pitchledger.plans.played import to_team_appearances, get_matches_with_team_names
from pitchledger.runtime import materialize
from pitchledger.sources.model import Model

AVERAGE_RATING = 1500.0
# A lead of this many rating points makes a win ten times as likely as a loss.
RATING_SCALE = 400.0
# Regularisation: every team is credited with this many draws against an average team.
ANCHOR_DRAWS = 2
RATING_TOLERANCE = 1e-6


def compute_schedule_adjusted_ratings(played_matches: DataFrame) -> DataFrame:
    """Rate each team per season as its mean opponent rating plus a scaled win-loss margin.

    The ratings depend on each other and are solved as one linear system. The anchor draws make the
    solution unique and bound its error by the largest residual.
    """
    head_to_head = materialize(
        to_team_appearances(played_matches)
        .groupBy("season_id", "team", "opponent")
        .agg(count("*").alias("played"), *count_outcomes("goals_for", "goals_against"))
    )
    teams = materialize(
        head_to_head.groupBy("season_id", "team")
        .agg(count("*").alias("degree"), *sum_measures("played", "wins", "losses"))
        .withColumn("node", generate_surrogate_key(["season_id", "team"]))
    )
    nodes = teams.select("season_id", "team", "node")
    edges = (
        head_to_head.join(nodes, ["season_id", "team"])
        .join(nodes.toDF("season_id", "opponent", "other"), ["season_id", "opponent"])
        .select("node", "other", col("played").alias("weight"))
    )
    equations = teams.withColumns(
        {
            "diagonal": col("played") + ANCHOR_DRAWS,
            "target": RATING_SCALE * (col("wins") - col("losses")),
        }
    )
    rating_offset = col("solution")
    avg_opponent_offset = (col("diagonal") * rating_offset - col("target")) / col(
        "played"
    )
    solution = solve(equations, edges, RATING_TOLERANCE)
    return equations.join(solution, "node").select(
        "season_id",
        "team",
        "played",
        "wins",
        "losses",
        (AVERAGE_RATING + rating_offset).alias("rating"),
        (AVERAGE_RATING + avg_opponent_offset).alias("schedule_strength"),
    )


def find_team_pools(model: Model) -> DataFrame:
    """Assign each team name to a pool: its connected component in the match graph."""
    components = connected_components(
        get_matches_with_team_names(model), "home_team", "away_team"
    )
    members = materialize(
        model.teams.select("team")
        .distinct()
        .join(components.toDF("team", "component"), "team", "left")
        .select("team", coalesce("component", "team").alias("component"))
    )
    pools = members.groupBy("component").agg(
        F.min("team").alias("pool"), count("*").alias("pool_size")
    )
    return salted_join(members, pools, ["component"], ["team"]).drop("component")
