"""Feature profiles of regular players, for similarity search and clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from pitchledger.operators.neighbours import nearest_neighbours
from pitchledger.plans.scraped import LINE_KEY, PLAYER_KEY
from pitchledger.plans.squads import filter_regular_players
from pitchledger.runtime import checkpoint

# Maps each feature (a standardised per-90 rate) to its source count column.
PROFILE_FEATURES = {"z_goals": "gls", "z_assists": "ast", "z_yellows": "crdy"}
NUM_SIMILAR_PLAYERS = 5
NUM_CLUSTERS = 6


def build_player_profiles(players: DataFrame) -> DataFrame:
    """Return regular players with their per-90-minute rates as z-scores over all regulars."""
    per_90_rates = [
        (90 * col(count_col) / col("minutes_played")).alias(feature)
        for feature, count_col in PROFILE_FEATURES.items()
    ]
    rates = checkpoint(
        filter_regular_players(players).select(*LINE_KEY, *PLAYER_KEY, *per_90_rates)
    )
    feature_stats = rates.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in PROFILE_FEATURES)
    ).first()
    return rates.withColumns(
        {
            feature: (col(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(
                PROFILE_FEATURES, feature_stats, strict=True
            )
        }
    )


def find_similar_players(
    profiles: DataFrame, k: int = NUM_SIMILAR_PLAYERS
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each player season's profile across all leagues."""
    id_cols = (*LINE_KEY, "player")
    return nearest_neighbours(profiles, id_cols, list(PROFILE_FEATURES), k).select(
        *LINE_KEY,
        "place",
        "player",
        *(col("other")[name].alias(f"other_{name}") for name in id_cols),
        "distance",
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Assign each player profile a ``cluster_no`` using k-means."""
    players = profiles.select(*PLAYER_KEY, *PROFILE_FEATURES)
    if players.isEmpty():
        return players.withColumn("cluster_no", lit(0))
    vectors = players.withColumn("features", array_to_vector(array(*PROFILE_FEATURES)))
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.005, predictionCol="cluster_no"
    )
    return kmeans.fit(vectors.select("features")).transform(vectors).drop("features")


def compute_cluster_centres(clustered: DataFrame) -> DataFrame:
    """Compute the size and centroid of each cluster."""
    return clustered.groupBy("cluster_no").agg(
        count("*").alias("players"),
        *(avg(feature).alias(feature) for feature in PROFILE_FEATURES),
    )
