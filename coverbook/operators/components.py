"""Connected components by randomised contraction.

Each iteration assigns every node a leader: the node with the smallest hash among itself and its
neighbours. Edge endpoints are then replaced by their leaders. This removes a constant fraction
of the nodes regardless of graph topology, so even long chains converge in a logarithmic number
of iterations, each over less data (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.operators.skew import lookup_join
from coverbook.sources.scratch import materialize
from coverbook.sources.sizing import estimated_bytes, fits_broadcast

# Target input size per task, so task and file counts decrease as the graph shrinks.
EDGE_BYTES_PER_TASK = 8 * 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of ``edges``, a DataFrame with two bigint columns.

    Returns ``node`` and ``component`` columns, where ``component`` is the ID of one of the
    component's nodes. Nodes that have only self-loops are omitted.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    edges = materialize(_normalize_edges(edges.toDF("a", "b")), "edges")
    leader_mappings = []
    while not edges.isEmpty():
        num_partitions = max(parallelism, estimated_bytes(edges) // EDGE_BYTES_PER_TASK)
        leaders = materialize(
            _choose_leaders(edges, seed=len(leader_mappings)).coalesce(num_partitions),
            "leaders",
        )
        leader_mappings.append(leaders)
        edges = materialize(
            _normalize_edges(_contract_edges(edges, leaders)).coalesce(num_partitions),
            "edges",
        )
    # Compose the mappings in reverse. Each large mapping is resolved once and replaces all later
    # ones. The small final mappings are joined together to avoid running a job for each.
    pending_mappings = []
    for leaders in reversed(leader_mappings):
        pending_mappings = [leaders, *pending_mappings]
        if not fits_broadcast(leaders):
            pending_mappings = [_resolve_leaders(pending_mappings)]
    return _resolve_leaders(pending_mappings or [edges]).toDF("node", "component")


def _resolve_leaders(leader_mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose successive mappings to find the final leader of each node in the first mapping."""
    nodes, *later_mappings = leader_mappings
    for leaders in later_mappings:
        joined = lookup_join(nodes, leaders.toDF("leader", "next"), ["leader"], "left")
        nodes = joined.select("node", F.coalesce("next", "leader").alias("leader"))
    return materialize(nodes, "components") if later_mappings else nodes


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.where(F.col("a") != F.col("b")).select(endpoints).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        # Pass the seed as a string: unlike numeric literals, strings are not inlined by codegen,
        # so all iterations reuse the same generated code.
        return F.xxhash64(F.lit(str(seed)), node_col)

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_node("a") <= hash_node("b"), F.col("a"))
        .otherwise(F.col("b"))
        .alias("offer"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    with_leader_a = lookup_join(edges, leaders.toDF("a", "leader_a"), ["a"])
    with_leaders = lookup_join(
        with_leader_a, leaders.toDF("b", "leader_b"), ["b"], skew_from=edges
    )
    return with_leaders.select(
        F.col("leader_a").alias("a"), F.col("leader_b").alias("b")
    )
