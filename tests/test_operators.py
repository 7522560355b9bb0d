"""Test the generic operators against brute-force results on skewed and worst-case inputs."""

import math
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, md5, row_number

from pitchledger.operators.components import connected_components
from pitchledger.operators.edit_join import edit_distance_join
from pitchledger.operators.history import versions
from pitchledger.operators.linear_system import solve
from pitchledger.operators.merge import match_keys, generate_surrogate_key, upsert
from pitchledger.operators.neighbours import nearest_neighbours
from pitchledger.operators.ranking import with_bucketed_rank
from pitchledger.runtime import resolve_run_folder
from pitchledger.sources import paths
from tests.by_hand.cells import edit_distance
from tests.support import assert_rows


def test_connected_components_on_long_chain_and_star_graph(spark, uncoalesced):
    chain = [(node, node + 1) for node in range(2000)]
    star = [(5000, node) for node in range(5001, 6000)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (9, 8), (7000, 7000)], "one long, other long"
    )
    grouped = connected_components(edges_df, "one", "other").groupBy("component")
    summary_df = grouped.agg(F.min("node"), F.max("node"), F.count("*")).drop(
        "component"
    )
    assert_rows(summary_df, [(0, 2000, 2001), (5000, 5999, 1000)])


@pytest.mark.parametrize("most_edits, crowded_block", [(1, 64), (1, 3), (3, 8)])
def test_edit_distance_join_finds_all_pairs_when_blocks_are_split(
    spark, most_edits, crowded_block
):
    rng = random.Random(most_edits)
    stems = {"".join(rng.choices("ab𝔘", k=rng.randint(0, 6))) for _ in range(60)}
    names = sorted(stems | {f"{stem} rovers united" for stem in stems})
    df = spark.createDataFrame([(0, name) for name in names], "league int, one string")
    pairs_df = edit_distance_join(
        df,
        df.toDF("league", "other"),
        ["league"],
        ("one", "other"),
        most_edits,
        crowded_block,
    )
    all_pairs = [
        (left, right, edit_distance(left, right)) for left in names for right in names
    ]
    expected = [pair for pair in all_pairs if pair[2] <= most_edits]
    assert_rows(pairs_df.select("one", "other", "edits"), expected)


def test_version_history_with_many_observations_per_key(spark, uncoalesced):
    rng = random.Random(3)
    histories = {
        "restless": [rng.choice([1, 1, 1, 2, None]) for _ in range(300)],
        "steady": [1] * 290 + [2] * 10,
        "rare": [None, None, 3],
    }
    rows = [
        (key, *entry)
        for key, values in histories.items()
        for entry in enumerate(values)
    ]
    expected = []
    for key, values in histories.items():
        starts = [
            next(run) for _, run in groupby(enumerate(values), lambda entry: entry[1])
        ]
        ends = [time for time, _ in starts[1:]] + [None]
        for version, ((time, value), end) in enumerate(zip(starts, ends), 1):
            expected.append((key, time, value, version, time, end))
    observations_df = spark.createDataFrame(rows * 2, "key string, time int, value int")
    assert_rows(versions(observations_df, ["key"], ["value"], ["time"]), expected)


def test_solver_handles_high_degree_node_and_cleans_up_intermediate_tables(spark):
    weights = {(0, 1): 2, (1, 2): 1, (0, 2): 5, (2, 3): 1, (4, 5): 3}
    matrix = np.zeros((6, 6))
    targets = [4.0, -1.0, 0.0, 7.0, 2.0, -2.0]
    for (src, dst), weight in weights.items():
        matrix[src, dst] = matrix[dst, src] = weight
    diagonal = matrix.sum(axis=1) + 2
    degrees = np.count_nonzero(matrix, axis=1).tolist()
    nodes_df = spark.createDataFrame(
        list(zip(range(6), degrees, diagonal.tolist(), targets)),
        "node long, degree long, diagonal double, target double",
    )
    edges_df = spark.createDataFrame(
        [
            (src, dst, matrix[src, dst].item())
            for src, dst in np.argwhere(matrix).tolist()
        ],
        "node long, other long, weight double",
    )
    scratch_dir = resolve_run_folder(spark, "step").rpartition("/")[0]
    initial_table_count = len(paths.entries(spark, scratch_dir))
    expected = np.linalg.solve(np.diag(diagonal) - matrix, targets)
    assert_rows(
        solve(nodes_df, edges_df, 1e-10, links_per_task=2), enumerate(expected.tolist())
    )
    assert len(paths.entries(spark, scratch_dir)) == initial_table_count + 2


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(100_000)
    first, second = (
        dict(df.select("id", generate_surrogate_key(["id"])).collect())
        for df in (keys_df, keys_df.repartition(7))
    )
    assert first == second
    assert len(set(first.values())) == len(first) and min(first.values()) > 0


def test_upsert_replaces_all_rows_for_key_and_preserves_inherited_columns(spark):
    schema = "key string, fresh int, held int"
    existing_rows = [(4, "a", 1, 1), (7, "a", 2, 2), (9, "b", 3, 3)]
    target_df = spark.createDataFrame(existing_rows, f"id long, {schema}")
    source_df = spark.createDataFrame(
        [(1, "a", 8, 8), (2, "c", 9, 9)], f"serial long, {schema}"
    )
    matched_df = match_keys(
        source_df, target_df, ["key"], "id", highest_used=9, inherited=["held"]
    )
    merged_df = upsert(target_df, target_df, matched_df, ["key"], "id")
    assert_rows(merged_df, [(4, "a", 8, 1), (9, "b", 3, 3), (11, "c", 9, 9)])


@pytest.mark.parametrize(
    "count, least_recall", [(1, 1), (4, 1), (30, 1), (12_000, 0.99)]
)
def test_nearest_neighbours_with_duplicates_and_outliers(spark, count, least_recall):
    rng = np.random.default_rng(count)
    scales = rng.choice([0, 0, 0.001, 1, 1, 1, 1, 10], (count, 1))
    points = rng.normal(size=(count, 3)) * scales
    rows = [(i, *point) for i, point in enumerate(points.tolist())]
    points_df = spark.createDataFrame(rows, "id long, x double, y double, z double")
    actual = nearest_neighbours(points_df, ["id"], list("xyz"), 5).collect()
    k = min(5, count - 1)
    assert sorted(row[:2] for row in actual) == [
        (i, n + 1) for i in range(count) for n in range(k)
    ]
    assert len(
        {(row.id, row.other.id) for row in actual if row.id != row.other.id}
    ) == len(actual)
    assert all(
        row.distance == pytest.approx(math.dist(*points[[row.id, row.other.id]]))
        for row in actual
    )
    radii = [
        np.partition(np.linalg.norm(points - point, axis=1), k)[k] for point in points
    ]
    assert sum(
        row.distance <= radii[row.id] * (1 + 1e-9) for row in actual
    ) >= least_recall * len(actual)


def test_bucketed_rank_matches_row_number(spark):
    df = spark.range(500).select(
        (col("id") % 2).alias("league"),
        (col("id") % 7).alias("points"),
        md5(col("id").cast("string")).alias("team"),
    )
    rank = row_number().over(
        Window.partitionBy("league").orderBy(desc("points"), "team")
    )
    expected = df.withColumn("place", rank).collect()
    assert_rows(with_bucketed_rank(df, ["league"], ["points"], "team"), expected)
