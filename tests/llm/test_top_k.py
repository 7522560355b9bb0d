"""Test dual-tree top-k search against brute-force inner products."""

import math

import duckdb
import numpy as np
import pytest

from pitchledger.llm import jobs, top_k
from pitchledger.llm.cover_tree import CoverTree, DualTreeSearch
from pitchledger.llm.jobs_sql import NEAREST_EMBEDDINGS
from tests.support import assert_rows


def generate_clustered_vectors(count, dimensions, spread, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-1000, 1000, (12, dimensions))
    return centres[rng.integers(0, 12, count)] + rng.integers(
        -spread, spread + 1, (count, dimensions)
    )


@pytest.mark.parametrize(
    "points, most_products",
    [
        (generate_clustered_vectors(6000, 8, 30), 0.4),
        (generate_clustered_vectors(2000, 64, 900), 1),
        (generate_clustered_vectors(2000, 3, 0), 1),
        (generate_clustered_vectors(500, 4, 9) * 2**20, 1),
    ],
    ids=["clusters", "diffuse", "ties", "beyond_doubles"],
)
def test_pruned_search_matches_brute_force(points, most_products):
    ids = np.random.default_rng(1).permutation(len(points))
    queries = CoverTree(ids[::5], points[::5])
    search = DualTreeSearch(queries, CoverTree(ids, points), 10)
    for query_id, scores, top_ids in zip(
        queries.ids, queries.points @ points.T, search.ids
    ):
        ranked_ids = ids[np.lexsort((ids, -scores))]
        assert top_ids.tolist() == ranked_ids[ranked_ids != query_id][:10].tolist()
    assert search.products <= most_products * len(queries.ids) * len(points)


def test_every_node_covers_its_points():
    tree = CoverTree(np.arange(3000), generate_clustered_vectors(3000, 8, 100))
    for start, size, radius, centre in zip(
        tree.starts, tree.sizes, tree.radii, tree.centres
    ):
        distances = np.linalg.norm(tree.points[start : start + size] - centre, axis=1)
        assert distances.max() <= radius + 1e-9


@pytest.mark.parametrize("count", [0, 1, 3, 200])
def test_handles_edge_case_vectors_across_blocks(spark, count):
    valid_vectors = dict(
        enumerate((generate_clustered_vectors(count, 4, 1) / 512).tolist())
    )
    if count > 3:
        valid_vectors |= {-5: [0.0] * 4, -10: [], -11: [0.5]}
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [1e30]]
    rows = [
        *valid_vectors.items(),
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 900),
        (None, [9.0]),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors_df = top_k.quantize_embeddings(
        embeddings_df.selectExpr("*", "1 AS vector", "2 AS score", "3 AS rank")
    )
    result_df = top_k.find_top_inner_products(
        vectors_df.where("vec_id % 5 = 0"), vectors_df, 10, 64, 16
    )
    expected = []
    for query_id in (vec_id for vec_id in valid_vectors if vec_id % 5 == 0):
        scores = {
            vec_id: round(
                2**20
                * sum(
                    x * y
                    for x, y in zip(valid_vectors[query_id], valid_vectors[vec_id])
                )
            )
            for vec_id in valid_vectors
        }
        top_ids = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:10]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert_rows(result_df, expected)


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        assert_rows(
            jobs.nearest_embeddings(spark, sample_dir),
            connection.sql(NEAREST_EMBEDDINGS).fetchall(),
        )
