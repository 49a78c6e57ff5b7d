"""Test embedding clustering and top-k search against brute-force references."""

from collections import Counter
from itertools import combinations
from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coverbook.llm import jobs, sql
from coverbook.llm.ball_tree import HIGHEST_SCORE, LOWEST_SCORE, ShardSearch
from coverbook.llm.embedding_dedup import group_similar_embeddings
from coverbook.llm.top_k import quantize, top_k_search
from coverbook.llm.vectors import spherical_kmeans, normalize_rows
from tests.comparison import assert_matches_sql
from tests.llm.samples import EMBEDDING_SCHEMA, frame, reference_component_ids

INVALID_VECTORS = [
    None,
    [0.0] * 6,
    [1.0] * 5 + [None],
    [1.0] * 5 + [nan],
    [-inf] + [1.0] * 5,
]


def make_embedding_rows():
    """Generate embedding rows that include a dense cluster and exact duplicates.

    The vectors are low-dimensional so that many similarity edges cross cell boundaries.
    """
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(500, 6)) * rng.uniform(0.1, 9, (500, 1))
    dense_cluster = scattered[0] * (1 + rng.normal(0, 0.02, (120, 6)))
    points = np.vstack(
        [scattered, dense_cluster, np.repeat(scattered[1:3], 40, axis=0)]
    ).astype(np.float32)
    return [(n, point.tolist(), n % 2) for n, point in enumerate(points)]


@pytest.fixture(scope="module")
def odd_vectors_dir(spark, tmp_path_factory):
    rows = make_embedding_rows()
    rows += [
        (1_000 + 50 * n, vector, 0) for n, vector in enumerate(INVALID_VECTORS * 2)
    ]
    rows += [(2_000, rows[0][1], None), (2_001, rows[0][1], None)]
    data_dir = str(tmp_path_factory.mktemp("vectors"))
    table = (
        frame(spark, rows, EMBEDDING_SCHEMA)
        .select("vec_id", "embedding", "label")
        .toArrow()
    )
    pq.write_table(table, f"{data_dir}/embeddings.parquet")
    return data_dir


@pytest.mark.parametrize("folder", ["medium_dir", "odd_vectors_dir"])
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.embedding_duplicates, sql.COSINE_GROUPS),
        (jobs.nearest_vectors, sql.TOP_K_INNER_PRODUCTS),
    ],
    ids=["groups", "nearest"],
)
def test_jobs_match_reference_sql(spark, request, job, statement, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_spherical_kmeans_recovers_cluster_directions():
    rng = np.random.default_rng(0)
    points = normalize_rows(np.tile(np.eye(3), (50, 1)) + rng.normal(0, 0.2, (150, 3)))
    assert np.diag(spherical_kmeans(points, 3)).min() > 0.99


def test_counts_each_edge_once_across_cells_and_blocks(spark, as_if_large):
    rows = make_embedding_rows()
    unit_vectors = normalize_rows(np.array([vector for _, vector, _ in rows]))
    is_similar = unit_vectors @ unit_vectors.T >= 0.93
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar[a, b] and a % 2 == b % 2
    ]
    component_ids = reference_component_ids(range(len(rows)), edges)
    degree = Counter(np.ravel(edges).tolist())
    vectors_df = frame(spark, rows, EMBEDDING_SCHEMA)
    actual = group_similar_embeddings(
        vectors_df, 0.93, "label", block_rows=25
    ).collect()
    assert sorted(actual) == [
        (n, degree[n], component_ids[n], component_ids[n] == n)
        for n in range(len(rows))
    ]


def test_zero_reach_finds_only_edges_within_cells(spark):
    angles = np.cumsum(np.random.default_rng(3).uniform(0.08, 0.13, 40))
    arc_df = frame(
        spark,
        [(n, [np.cos(a), np.sin(a)], 0) for n, a in enumerate(angles)],
        EMBEDDING_SCHEMA,
    )
    actual = group_similar_embeddings(arc_df, 0.99, reach=0, block_rows=10).collect()
    num_clusters = sum(row.kept for row in actual)
    assert num_clusters == 5 and sum(row.n_links for row in actual) == 2 * (
        40 - num_clusters
    )


def test_clustering_handles_duplicate_ids_null_ids_and_mixed_dimensions(spark):
    rows = [
        (1, [1e300]),
        (2, [1e-300, 0.0]),
        (3, [0.0, 1.0]),
        (3, [0.0, 1.0]),
        (None, [2.0]),
    ]
    vectors_df = frame(
        spark, [*rows, (4, []), (5, [])], "vec_id bigint, embedding array<double>"
    )
    assert Counter(group_similar_embeddings(vectors_df, 0.9).collect()) == Counter(
        [
            (1, 2, 1, True),
            (2, 2, 1, False),
            (None, 2, 1, False),
            (4, 0, 4, True),
            (5, 0, 5, True),
        ]
        + [(3, 1, 3, True)] * 2
    )


def reference_top_k(vectors, queries, k):
    hits = []
    for query_id, query in queries:
        products = [
            (sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        ranked = sorted(
            (-min(max(p, LOWEST_SCORE), HIGHEST_SCORE), vec_id)
            for p, vec_id in products
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(hits)


def make_clustered_points(num_rows):
    rng = np.random.default_rng(2)
    centroids = rng.integers(-40, 40, (12, 5))
    return centroids[rng.integers(0, 12, num_rows)] + rng.integers(-1, 2, (num_rows, 5))


def test_shared_lower_bound_improves_ball_tree_pruning():
    points = make_clustered_points(3_000)
    ids = np.arange(3_000)

    def search(lower_bounds):
        return ShardSearch(ids, points, ids[:40], points[:40], lower_bounds, 5).run(
            leaf_rows=16
        )

    baseline = search(np.full(40, LOWEST_SCORE))
    bounded = search(baseline.scores[:, -1])
    rows = list(enumerate(points.tolist()))
    expected = [hit[2] for hit in reference_top_k(rows, rows[:40], 5)]
    assert baseline.ids.ravel().tolist() == bounded.ids.ravel().tolist() == expected
    assert bounded.products < baseline.products < 0.3 * 40 * 3_000


@pytest.mark.parametrize("k", [5, 1_000], ids=["few", "all"])
def test_top_k_handles_ties_and_edge_cases_across_shards_and_query_blocks(spark, k):
    rows = list(enumerate(make_clustered_points(400).tolist()))
    rows += [(500 + n, rows[0][1]) for n in range(200)]
    rows += [
        (700, []),
        (707, [0] * 5),
        (714, [3] * 7),
        (721, [2**62, 1]),
        (728, [-(2**40) - 1]),
    ]
    invalid_rows = [(None, [99] * 5), (735, None), (742, [1, None])]
    vectors_df = frame(
        spark, rows + rows[:9] + invalid_rows, "vec_id bigint, embedding array<bigint>"
    )
    sizes = {"shard_rows": 25, "query_block_rows": 10, "leaf_rows": 4}
    actual = top_k_search(
        vectors_df, vectors_df.where("vec_id % 7 = 0"), k, **sizes
    ).collect()
    assert sorted(actual) == reference_top_k(
        rows, [row for row in rows if row[0] % 7 == 0], k
    )


def test_quantize_rounds_down_and_search_rejects_float_vectors(spark):
    vectors_df = frame(
        spark, [(1, [0.5, -0.001, 0.003], 0), (2, [nan], 0)], EMBEDDING_SCHEMA
    )
    quantized = vectors_df.select(quantize(F.col("embedding"), 256)).collect()
    assert [row[0] for row in quantized] == [[128, -1, 0], None]
    with pytest.raises(TypeError):
        top_k_search(vectors_df, vectors_df, 1)
