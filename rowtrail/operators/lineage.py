"""Key lineage: resolve chains of key changes, and group keys that are linked by a shared value.

Both use pointer jumping, so the number of iterations is logarithmic in the length of the longest chain. Each
iteration is materialized to shared storage, so losing an executor recomputes only part of one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtrail.operators.lookups import join_salted
from rowtrail.operators.ordered import Ordering, after
from rowtrail.sources.scratch import materialize, materialize_and_count

_UNRESOLVED_CONDITION = "successor IS NOT NULL"


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each ``node`` to the end of its chain by following ``successor`` pointers.

    A successor is another node, or null for the last node; chains must be acyclic. Returns the same rows without
    ``successor``, with ``target`` taken from the chain's last node and ``hops`` set to the number of nodes traversed.
    """
    links, pending_count = materialize_and_count(
        links.withColumn("hops", F.lit(1).cast("long")), _UNRESOLVED_CONDITION
    )
    resolved = links.filter("successor IS NULL")
    pending = links.filter(_UNRESOLVED_CONDITION)
    jump_columns = {
        "successor": F.col("_ahead.successor"),
        "target": F.col("_ahead.target"),
        "hops": F.expr("hops + _ahead.hops"),
    }
    while pending_count:
        lookup = resolved.union(pending).selectExpr(
            "node AS successor", "struct(successor, target, hops) AS _ahead"
        )
        advanced = (
            pending.join(lookup, "successor")
            .withColumns(jump_columns)
            .select(*links.columns)
        )
        advanced, pending_count = materialize_and_count(advanced, _UNRESOLVED_CONDITION)
        resolved = resolved.union(advanced.filter("successor IS NULL"))
        pending = advanced.filter(_UNRESOLVED_CONDITION)
    return resolved.drop("successor")


def resolve_key_lineage(
    key_changes: DataFrame, scope: Sequence[str], order_column: str
) -> DataFrame:
    """Add ``final_id`` and ``hops`` to each key change from ``old_id`` to ``new_id``.

    A change's successor is the next change in the same ``scope`` whose ``old_id`` equals its ``new_id``.
    ``order_column`` must hold a unique sequence number.
    """
    # Emit each change under both its old and its new id. The new-id row looks ahead for the successor.
    unpivoted = key_changes.selectExpr(
        "*", "stack(2, old_id, true, new_id, false) AS (_id, _leaves)"
    )
    ordering = Ordering.plan(unpivoted, [*scope, "_id"], [order_column])
    linked = ordering.scan(
        unpivoted, successor=after(F.when(F.col("_leaves"), F.col(order_column)))
    ).filter("NOT _leaves")
    links = linked.select(
        *key_changes.columns,
        F.col(order_column).alias("node"),
        "successor",
        F.col("new_id").alias("target")
    )
    return resolve_chains(links).select(
        *key_changes.columns, F.col("target").alias("final_id"), "hops"
    )


def group_linked_keys(df: DataFrame, key: str, link: Column) -> DataFrame:
    """Group keys that share a non-null ``link`` value, directly or transitively.

    Returns each key with its ``group_id`` (the group's minimum key) and ``group_size``. Each key is connected only
    to the minimum key with the same value, so even a very common value adds just one edge per key.
    """
    key_links = df.select(F.col(key).alias("high"), link.alias("_link")).filter(
        "_link IS NOT NULL"
    )
    shared_links = (
        key_links.groupBy("_link")
        .agg(F.min("high").alias("low"), F.max("high").alias("_top"))
        .filter("low < _top")
    )
    roots = find_connected_components(
        join_salted(key_links, shared_links, ["_link"], ["high"], "inner").select(
            "high", "low"
        )
    )
    group_sizes = roots.groupBy(F.col("target").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    key_groups = (
        df.select(key)
        .distinct()
        .join(roots.withColumnRenamed("node", key), key, "left")
        .select(key, F.coalesce("target", key).alias("group_id"))
    )
    return join_salted(key_groups, group_sizes, ["group_id"], [key]).fillna(
        {"group_size": 1}
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the graph with edges between ``high`` and ``low``.

    Returns each ``node`` with its component's minimum node as ``target``; the minimum nodes themselves are omitted.
    Each iteration points every node at its minimum neighbour, follows the pointers and contracts the resulting trees.
    Every two iterations at least halve the number of nodes that still have an edge.
    """
    roots = edges.selectExpr("high AS node", "low AS target").limit(0)
    while True:
        edges = edges.filter("high != low").selectExpr(
            "greatest(high, low) AS high", "least(high, low) AS low"
        )
        edges, edge_count = materialize_and_count(edges.distinct())
        if not edge_count:
            return roots
        parents = edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("target")
        )
        successors = parents.selectExpr("node AS target", "node AS successor")
        tree_roots = resolve_chains(
            join_salted(parents, successors, ["target"], ["node"])
        ).select("node", "target")
        roots = materialize(
            _relabel(roots, tree_roots, "target").unionByName(tree_roots)
        )
        edges = _relabel(_relabel(edges, tree_roots, "high"), tree_roots, "low")


def _relabel(df: DataFrame, tree_roots: DataFrame, column: str) -> DataFrame:
    joined = join_salted(df, tree_roots.toDF(column, "_root"), [column], df.columns)
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")
