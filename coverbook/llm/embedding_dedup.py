"""Near-duplicate detection for embeddings by cosine similarity within spherical k-means cells.

Each vector's primary cell is that of its nearest centroid (Abbas et al., "SemDeDup", 2023). If two
similar vectors fall in different cells, one is at most half their distance from the cell boundary.
Vectors are therefore replicated to every cell whose boundary is that close, so no link is missed.

Each cell is hash-partitioned into blocks, and a task multiplies one block of primary vectors by one
other block. It emits a link count and one edge per linked vector rather than every pair. Identical
vectors are collapsed into a single node.
"""

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.llm.batches import to_list_array
from coverbook.llm.groups import merge_components, with_component_id
from coverbook.llm.vectors import (
    MAX_CELLS,
    as_matrix,
    is_finite,
    sample_vectors,
    spherical_kmeans,
    normalize_rows,
)
from coverbook.operators.skew import lookup_join
from coverbook.sources.scratch import materialize

BLOCK_ROWS = 2048

_MATMUL_BATCH_ROWS = 256
_ROUNDING_TOLERANCE = 1e-6


def group_similar_embeddings(
    df: DataFrame,
    threshold: float,
    within: str | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    reach: float = 1.0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link vectors with cosine similarity >= ``threshold`` and the same ``within`` column value.

    Returns, for every row, ``vec_id``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether that is the
    row's own id). ``reach`` scales the replication margin around cell boundaries. At 1 the result
    is exact; at 0 vectors are only compared within their primary cell, which is much cheaper on
    unclustered data.

    A row has no links if its ``within`` value is null, or its vector is null, empty, zero, or has
    a null or non-finite component. Shorter vectors are zero-padded. Duplicate rows link to each
    other and get the same result. Null ids are ignored when choosing a component's id.
    Empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    scope = F.col(within) if within else F.lit(0)
    is_valid = is_finite(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0)
    input_df = df.select(
        F.col(id_col).alias("vec_id"),
        scope.alias("scope"),
        F.when(is_valid, F.col(vector_col)).alias("vector"),
    )
    grouped = input_df.dropna(subset=["scope", "vector"]).groupBy("scope", "vector")
    deduped = grouped.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialize(
        deduped.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )

    max_scope_size = nodes.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    n_cells = min(MAX_CELLS, 1 + ceil(max_scope_size / block_rows))
    centroids = spherical_kmeans(
        normalize_rows(sample_vectors(nodes, n_cells)), n_cells
    )
    margin = reach * sqrt(max(0.0, 2 - 2 * threshold)) / 2
    assigned = nodes.withColumn("cells", _cells(df.sparkSession, centroids, margin))
    tiles = _build_tiles(materialize(assigned, "cells"), block_rows)
    edges = materialize(_link_similar_vectors(tiles, threshold), "links")

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_component_id(nodes, edges.select("node", "root")).join(
        link_counts, "node", "left"
    )
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    linked = components.select("scope", "vector", n_links, "component_id").where(
        F.col("n_links") > 0
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(
        input_df, materialize(linked, "groups"), ["scope", "vector"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _cells(spark: SparkSession, centroids: np.ndarray, margin: float) -> Column:
    """Return each vector's primary cell, then the cells whose boundary is within ``margin``."""
    broadcast_centroids = spark.sparkContext.broadcast(centroids)

    @F.arrow_udf("array<int>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        centres = broadcast_centroids.value
        dim = centres.shape[1]
        centre_distances = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
        cell_lists = []
        for start in range(0, len(vectors), _MATMUL_BATCH_ROWS):
            points = normalize_rows(
                as_matrix(vectors.slice(start, _MATMUL_BATCH_ROWS), dim)
            )
            cosines = points[:, :dim] @ centres.T
            primary_cell = cosines.argmax(axis=1)
            in_margin = (
                cosines.max(axis=1, keepdims=True) - cosines
                <= margin * centre_distances[primary_cell] + _ROUNDING_TOLERANCE
            )
            row, cell = np.nonzero(in_margin)
            primary_first = np.lexsort([cell != primary_cell[row], row])
            cell_lists.append(
                to_list_array(
                    cell[primary_first].astype(np.int32), in_margin.sum(axis=1)
                )
            )
        return pa.concat_arrays(cell_lists)

    return assign_cells("vector")


def _build_tiles(assigned: DataFrame, block_rows: int) -> DataFrame:
    """Emit each cell member once per block pair (``left``, ``right``) that includes its block.

    A cell's primary blocks are numbered first. Only they appear on the left, so replicas are never
    compared with each other.
    """
    members = assigned.select("*", F.posexplode("cells").alias("choice", "cell"))
    members = members.withColumn("resides", F.col("choice") == 0)
    block_counts = members.groupBy("scope", "cell").agg(
        F.ceil(F.count_if("resides") / block_rows).alias("own"),
        F.ceil(F.count_if(~F.col("resides")) / block_rows).alias("guest"),
    )
    block_counts = materialize(block_counts.where(F.col("own") > 0), "blocks")
    n_primary = F.col("own")
    n_replica = F.col("guest")
    node_hash = F.xxhash64("node")
    block = F.when(F.col("resides"), F.pmod(node_hash, n_primary)).otherwise(
        n_primary + F.pmod(node_hash, n_replica)
    )
    partners = F.sequence(
        F.lit(0),
        F.when(F.col("resides"), n_primary + n_replica).otherwise(n_primary) - 1,
    )
    bucketed = lookup_join(members, block_counts, ["scope", "cell"]).withColumn(
        "block", block
    )
    return bucketed.withColumn("partner", F.explode(partners)).select(
        *("scope", "cell", "block", "resides", "node", "copies", "vector"),
        F.least("block", "partner").alias("left"),
        F.greatest("block", "partner").alias("right"),
        F.col("cells")[0].alias("home"),
        F.when(F.col("resides"), F.col("cells")).alias("visits"),
    )


def _link_similar_vectors(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return, per tile, each linked ``node`` with its component ``root`` and ``links`` count."""

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    grouped = tiles.groupBy("scope", "cell", "left", "right")
    return grouped.applyInArrow(compare, "node bigint, root bigint, links bigint")


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    cell, left_block, right_block = (
        tile[name][0].as_py() for name in ("cell", "left", "right")
    )
    block, primary_cell, copies = (
        tile[name].to_numpy() for name in ("block", "home", "copies")
    )
    left = np.flatnonzero(block == left_block)
    right = np.flatnonzero(block == right_block)
    points = normalize_rows(as_matrix(tile["vector"]))
    right_matrix = points[right].T
    # Vectors replicated to each other's cells are compared twice. Count only the lower cell id.
    cell_lists = tile["visits"].combine_chunks()
    row_ids = pc.list_parent_indices(cell_lists).to_numpy()
    cell_ids = cell_lists.flatten().to_numpy()
    in_lower_cell = np.zeros((len(tile), max(cell, primary_cell.max()) + 1), bool)
    in_lower_cell[row_ids[cell_ids < cell], cell_ids[cell_ids < cell]] = True
    root = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for batch in np.array_split(left, len(left) // _MATMUL_BATCH_ROWS + 1):
        rows, columns = np.nonzero(points[batch] @ right_matrix >= threshold)
        a, b = batch[rows], right[columns]
        is_new_pair = (
            a < b if left_block == right_block else ~in_lower_cell[a, primary_cell[b]]
        )
        a, b = a[is_new_pair], b[is_new_pair]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        root = merge_components(root, a, b)
    node = tile["node"].to_numpy()
    is_linked = link_counts > 0
    return pa.table(
        {
            "node": node[is_linked],
            "root": node[root[is_linked]],
            "links": link_counts[is_linked],
        }
    )
