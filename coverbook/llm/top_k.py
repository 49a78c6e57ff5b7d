"""Exact top-k maximum inner product search for any number of queries.

Vectors are partitioned into cells around sampled centroids, and cells into shards that fit in one
task. Each query first searches the ball trees of the cell with the highest-scoring centroid. The
kth score found there becomes a lower bound for the second pass: the query probes only cells whose
upper bound reaches that score, and their trees prune against it from the root. Queries are
shuffled in blocks; only the cells' centroids and radii are broadcast.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from coverbook.llm.ball_tree import LOWEST_SCORE, ShardSearch, build_tree, upper_bounds
from coverbook.llm.batches import to_list_array
from coverbook.llm.vectors import (
    MAX_CELLS,
    SAMPLES_PER_CELL,
    as_matrix,
    is_finite,
    sample_vectors,
    pad_matrix,
)
from coverbook.sources.scratch import materialize

SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 8192
LEAF_ROWS = 128

_MATMUL_BATCH_ROWS = 512
_HIT_COLUMNS = ["query", "query_id", "vec_id", "score"]


def quantize(vector: Column, scale: float) -> Column:
    """Multiply each component by ``scale`` and round down; return null unless all are finite."""
    quantized = F.transform(
        vector, lambda component: F.floor(component.cast("double") * scale)
    )
    return F.when(is_finite(vector), quantized)


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Find each query's top ``k`` vectors by inner product, excluding those with its own id.

    Both DataFrames need integer ids and integer vectors, such as from :func:`quantize`. Returns
    ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and a
    query with fewer than ``k`` candidates gets them all. Scores are clamped to the bigint range.

    Rows with a null id, vector or component are skipped. Shorter and empty vectors are zero-padded.
    Duplicate rows count once; distinct vectors that share an id count separately.
    Empty input gives empty output. Other columns are ignored, so their names cannot conflict.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Among identical vectors only the k + 1 smallest ids matter; the extra allows for a self-match.
    id_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    candidates = _select_valid_vectors(vectors, vec_id, vector).withColumn(
        "turn", id_rank
    )
    candidates = candidates.where(F.col("turn") <= k + 1).drop("turn").distinct()
    index = _IvfIndex(materialize(candidates, "vectors"), shard_rows)

    routed_queries = (
        _select_valid_vectors(queries, vec_id, vector)
        .distinct()
        .withColumn("floor", F.lit(LOWEST_SCORE))
    )
    routed_queries = routed_queries.withColumns(
        {"query": F.monotonically_increasing_id(), "cells": index.route(1)}
    )
    routed_queries = materialize(routed_queries, "queries")
    first_hits = materialize(
        _top_k_hits(index.search(routed_queries, k, query_block_rows, leaf_rows), k),
        "hits",
    )

    kth_scores = first_hits.where(F.col("rank") == k).select("query", "score")
    bounded_queries = routed_queries.join(kth_scores, "query", "left").withColumn(
        "floor", F.coalesce("score", "floor")
    )
    bounded_queries = bounded_queries.withColumn(
        "cells", F.array_except(index.route(MAX_CELLS), "cells")
    )
    other_hits = index.search(
        materialize(bounded_queries, "queries"), k, query_block_rows, leaf_rows
    )
    hits = _top_k_hits(first_hits.drop("rank").union(other_hits), k)
    return hits.select("query_id", "rank", "vec_id", "score")


class _IvfIndex:
    """Inverted file index of vectors by nearest centroid, with per-cell radius and shard count."""

    def __init__(self, vectors: DataFrame, shard_rows: int):
        sample = sample_vectors(
            vectors, min(MAX_CELLS, 1 + ceil(vectors.count() / shard_rows))
        )
        tree = build_tree(sample if len(sample) else np.zeros((1, 1)), SAMPLES_PER_CELL)
        centroids = np.array([leaf.centre for leaf in tree.leaves()])
        self._centres = vectors.sparkSession.sparkContext.broadcast(centroids)
        assignments = vectors.withColumn("place", self._nearest()).select(
            "id", "vector", "place.*"
        )
        self._placed = materialize(assignments, "cells")
        self._radii = np.zeros(len(centroids))
        self._shards = np.zeros(len(centroids), np.int32)
        cell_stats = self._placed.groupBy("cell").agg(F.max("distance"), F.count("*"))
        for cell, radius, row_count in cell_stats.collect():
            self._radii[cell], self._shards[cell] = radius, ceil(row_count / shard_rows)

    def route(self, max_probes: int) -> Column:
        """Select up to ``max_probes`` cells whose upper bound reaches the query's ``floor`` score.

        Cells are ordered by descending inner product between the query and their centroid.
        """
        broadcast_centroids = self._centres
        radii = self._radii
        non_empty = self._shards > 0

        @F.arrow_udf("array<int>")
        def select_cells(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            points = as_matrix(vectors, broadcast_centroids.value.shape[1]).astype(
                float
            )
            centroids = pad_matrix(broadcast_centroids.value, points.shape[1])
            cell_lists = []
            for start in range(0, len(points), _MATMUL_BATCH_ROWS):
                batch = slice(start, start + _MATMUL_BATCH_ROWS)
                bounds = upper_bounds(points[batch], centroids, radii)
                order = np.argsort(-points[batch] @ centroids.T, axis=1).astype(
                    np.int32
                )
                probe_mask = non_empty & (
                    bounds >= min_scores[batch].to_numpy()[:, None]
                )
                probe_mask = np.take_along_axis(probe_mask, order, axis=1)
                probe_mask &= probe_mask.cumsum(axis=1) <= max_probes
                cell_lists.append(
                    to_list_array(order[probe_mask], probe_mask.sum(axis=1))
                )
            return pa.concat_arrays(cell_lists)

        return select_cells("vector", "floor")

    def search(
        self, queries: DataFrame, k: int, block_rows: int, leaf_rows: int
    ) -> DataFrame:
        """Search every shard of each cell with every block of queries routed to that cell."""
        probes = queries.select(
            "query", "id", "vector", "floor", F.explode("cells").alias("cell")
        )
        block_counts = np.zeros_like(self._shards)
        for cell, row_count in probes.groupBy("cell").count().collect():
            block_counts[cell] = ceil(row_count / block_rows)
        num_shards = F.lit(self._shards)[F.col("cell")]
        num_blocks = F.lit(block_counts)[F.col("cell")]
        indexed_vectors = self._placed.where(num_blocks > 0).select(
            *("id", "vector", "cell"),
            F.pmod(F.hash("id", "vector"), num_shards).alias("shard"),
            F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        )
        probes = probes.select(
            "*",
            F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("shard"),
            F.pmod(F.hash("query"), num_blocks).alias("block"),
        )

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard, block, k, leaf_rows)

        group_keys = ("cell", "shard", "block")
        cogrouped = indexed_vectors.groupBy(*group_keys).cogroup(
            probes.groupBy(*group_keys)
        )
        return cogrouped.applyInArrow(
            search_shard, ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
        )

    def _nearest(self) -> Column:
        broadcast_centroids = self._centres

        @F.arrow_udf("struct<cell:int,distance:double>")
        def find_nearest_cell(vectors: pa.Array) -> pa.Array:
            points = as_matrix(vectors, broadcast_centroids.value.shape[1]).astype(
                float
            )
            centroids = pad_matrix(broadcast_centroids.value, points.shape[1])
            half_sq_norms = (centroids**2).sum(axis=1) / 2
            batches = np.array_split(points, len(points) // _MATMUL_BATCH_ROWS + 1)
            nearest = [
                (batch @ centroids.T - half_sq_norms).argmax(axis=1)
                for batch in batches
            ]
            cell = np.concatenate(nearest).astype(np.int32)
            distance = np.linalg.norm(points - centroids[cell], axis=1)
            return pa.StructArray.from_arrays([cell, distance], ["cell", "distance"])

        return find_nearest_cell("vector")


def _select_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    vectors = df.select(
        F.col(vec_id).cast("bigint").alias("id"), F.col(vector).alias("vector")
    )
    if not isinstance(vectors.schema["vector"].dataType.elementType, IntegralType):
        raise TypeError(f"{vector} must be an array of integers; quantize it first")
    vectors = vectors.where(F.col("id").isNotNull() & F.forall("vector", F.isnotnull))
    return vectors.withColumn("vector", F.col("vector").cast("array<bigint>"))


def _search_shard(shard: pa.Table, block: pa.Table, k: int, leaf_rows: int) -> pa.Table:
    if not len(shard) or not len(block):
        return pa.table({name: np.zeros(0, np.int64) for name in _HIT_COLUMNS})
    vector_ids = shard["id"].to_numpy()
    vectors = as_matrix(shard["vector"])
    queries = as_matrix(block["vector"], vectors.shape[1])
    query_keys, query_ids, min_scores = (
        block[name].to_numpy() for name in ("query", "id", "floor")
    )
    vectors = pad_matrix(vectors, queries.shape[1])
    result = ShardSearch(vector_ids, vectors, query_ids, queries, min_scores, k).run(
        leaf_rows
    )
    query_rows = np.nonzero(result.filled)[0]
    hits = [
        query_keys[query_rows],
        query_ids[query_rows],
        result.ids[result.filled],
        result.scores[result.filled],
    ]
    return pa.table(hits, names=_HIT_COLUMNS)


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).where(F.col("rank") <= k)
