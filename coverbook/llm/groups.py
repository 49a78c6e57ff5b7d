"""Group linked near-duplicates into connected components without enumerating all pairs.

Each task merges the links it finds locally and emits one edge per linked node. Spark then merges
the partial components from different tasks.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.operators.components import connected_components
from coverbook.operators.skew import lookup_join
from coverbook.sources.scratch import materialize


def merge_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge new edges into a copy of ``root``, which maps each node to its component's minimum."""
    root = root.copy()
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the minimum ``first_id`` in each node's connected component."""
    linked = nodes.select("node", "first_id").join(connected_components(edges), "node")
    linked = materialize(linked, "linked")
    min_ids = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    component_ids = lookup_join(linked, min_ids, ["component"]).select(
        "node", "component_id"
    )
    joined = nodes.join(component_ids, "node", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "first_id"))
