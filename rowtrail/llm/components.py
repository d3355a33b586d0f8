"""Finds the connected components of an edge table of any size using partition-local graph contraction.

Each task contracts a bounded partition of the edges into star graphs. Stars that share a node are then connected, and
the resulting smaller graph is solved recursively. Star roots are chosen by a new hash order at each level, so even long
chains shrink by a constant factor. Dense clusters of near-duplicates collapse at the first level.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtrail.llm.text import mix_hashes
from rowtrail.operators.lookups import Lookup
from rowtrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

LINKS_PER_TASK = 1_000_000


def find_connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> Lookup:
    """Map each ``node`` to the ``root`` of its component, given edges between the 64-bit node IDs ``a`` and ``b``.

    The root is an arbitrary member of the component. Duplicate edges, reversed edges and self-loops are allowed.
    """
    return _contract_graph(
        Lookup.store(links.select("a", "b")), links_per_task, level=0
    )


def _contract_graph(links: Lookup, links_per_task: int, level: int) -> Lookup:
    partitioned_df = links.rows.repartition(
        max(math.ceil(links.count / links_per_task), 1)
    )
    stars = Lookup.store(
        partitioned_df.mapInArrow(
            partial(_build_star_edges, level), "node long, root long, rank long"
        )
    )
    # A node is in at most one star per task, so this aggregation has no hot key.
    roots = Lookup.store(
        stars.rows.groupBy("node").agg(F.min_by("root", "rank").alias("root"))
    )
    if roots.count == stars.count:
        return roots
    members_df = stars.rows.selectExpr("node", "root AS star")
    root_edges_df = roots.join(members_df, ["node"]).selectExpr(
        "node AS member", "star AS node", "root AS a"
    )
    root_edges_df = roots.join(
        root_edges_df, ["node"], spread_by=["member"]
    ).selectExpr("a", "root AS b")
    parent_roots = _contract_graph(
        Lookup.store(root_edges_df.filter("a != b").distinct()),
        links_per_task,
        level + 1,
    )
    merged_df = parent_roots.join(
        roots.rows.selectExpr("node AS member", "root AS node"),
        ["node"],
        spread_by=["member"],
    )
    return Lookup.store(
        merged_df.selectExpr("member AS node", "coalesce(root, node) AS root")
    )


def _build_star_edges(
    level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints, axis=1).ravel()
    ranks = mix_hashes(mix_hashes(endpoints.view(np.uint64) + np.uint64(level))).view(
        np.int64
    )
    ranks, first_indices, node_indices = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = _find_min_reachable_nodes(len(ranks), *node_indices.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "root": nodes[roots], "rank": ranks[roots]})


def _find_min_reachable_nodes(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find: attach each tree to its lowest neighbour and compress paths until no edge connects two trees."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        crosses_trees = parent[left] != parent[right]
        left = parent[left[crosses_trees]]
        right = parent[right[crosses_trees]]
    return parent
