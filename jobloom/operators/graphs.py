"""Graph algorithms that iterate joins until convergence.

Each iteration is materialized, so losing an executor costs at most one iteration. Only the final result is kept in the
shared folder.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    least,
    lit,
    struct,
    when,
)

from jobloom.operators.spread import skew_lookup_join
from jobloom.workspace import materialize, materialize_counted, temporary_folder


def find_roots(edges: DataFrame, node: str, parent: str) -> DataFrame:
    """Resolve each node to its root ancestor. Returns ``node``, ``root``, ``depth`` and ``endless``.

    If a node has several parents, the smallest is used. A root is an id with no parent or no rows of its own. If a
    chain leads into a cycle, ``root`` and ``depth`` are null.

    Uses pointer jumping: each iteration points an unresolved node at its ancestor's ancestor, doubling the distance
    covered, so a chain of length n takes log2(n) iterations.
    """
    # Add parents that have no rows of their own as roots, so every pointer has a match in the join.
    endpoints = array(
        struct(
            col(node).alias("id"),
            col(parent).alias("parent"),
            lit(True).alias("listed"),
        ),
        struct(
            col(parent).alias("id"),
            lit(None).alias("parent"),
            lit(False).alias("listed"),
        ),
    )
    ids = edges.select(inline(endpoints)).filter(col("id").isNotNull())
    min_parent = F.min("parent")
    pointers = ids.groupBy("id").agg(
        bool_or("listed").alias("listed"),
        bool_or(~col("listed")).alias("is_parent"),
        coalesce(min_parent, "id").alias("ancestor"),
        min_parent.isNotNull().cast("bigint").alias("depth"),
        min_parent.isNull().alias("ended"),
    )

    resolved_dfs: list[DataFrame] = []
    with temporary_folder(edges.sparkSession) as temp_dir:
        while True:
            pointers, counts = materialize_counted(
                pointers, "pass", temp_dir, ended=count_if("ended"), n=count("*")
            )
            all_nodes = functools.reduce(DataFrame.unionByName, resolved_dfs, pointers)
            # The unresolved node nearest a root always resolves in the next iteration, so if none did, none ever will.
            if counts["ended"] in (0, counts["n"]):
                break
            resolved_dfs.append(pointers.filter("ended"))
            ancestors = all_nodes.filter("is_parent")
            next_hops = ancestors.selectExpr(
                "id AS ancestor", "ancestor AS next", "depth AS further", "ended"
            )
            joined = skew_lookup_join(
                pointers.filter(~col("ended")).drop("ended"), next_hops, "ancestor"
            )
            pointers = joined.selectExpr(
                "id",
                "listed",
                "is_parent",
                "next AS ancestor",
                "depth + further AS depth",
                "ended",
            )

        roots = all_nodes.filter("listed").select(
            col("id").alias(node),
            when(col("ended"), col("ancestor")).alias("root"),
            when(col("ended"), col("depth")).alias("depth"),
            (~col("ended")).alias("endless"),
        )
        return materialize(roots, "roots")


def group_by_shared_values(members: DataFrame, node: str, value: str) -> DataFrame:
    """Group nodes that share a value, directly or transitively. Returns ``node``, ``group_id`` and ``group_size``.

    Node ids are integers, and a group's id is its minimum node id. Nodes that share no value are omitted. Each node
    is linked only to the minimum node with the same value, so n nodes produce n edges instead of n squared.
    """
    node_values = members.select(
        col(node).alias("a"), col(value).alias("value")
    ).dropna()
    node_bounds = node_values.groupBy("value").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    with temporary_folder(members.sparkSession) as temp_dir:
        shared_values = materialize(
            node_bounds.filter("b < last").drop("last"), "shared-values", temp_dir
        )
        edges = skew_lookup_join(node_values, shared_values, "value").select("a", "b")
        labels = materialize(connected_components(edges, temp_dir), "labels")
    group_sizes = labels.groupBy("label").agg(count("*").alias("group_size"))
    labels_with_size = skew_lookup_join(labels, group_sizes, "label")
    return labels_with_size.select(
        col("id").alias(node), col("label").alias("group_id"), "group_size"
    )


def connected_components(edges: DataFrame, temp_dir: str) -> DataFrame:
    """Return ``id`` and ``label`` (the minimum id in its component) for each node in the two-column ``edges``.

    Alternates large-star and small-star steps until every component is a star around its minimum node (Kiveris et
    al., "Connected components in MapReduce and beyond", 2014). The edge count never grows, and a node's neighbours are
    only aggregated, never collected. The result is backed by a table in ``temp_dir``.
    """
    is_small_star = False
    while True:
        normalized = (
            edges.toDF("a", "b")
            .filter("a <> b")
            .selectExpr("least(a, b) AS low", "greatest(a, b) AS high")
        )
        unique_edges = materialize(normalized.distinct(), "edges", temp_dir)
        neighbours = unique_edges.selectExpr(
            "stack(2, low, high, high, low) AS (id, near)"
        )
        nodes = neighbours.groupBy("id").agg(
            least(F.min("near"), "id").alias("label"),
            expr("count_if(near < id) > 1").alias("is_fork"),
            expr("min(near) < id AND id < max(near)").alias("is_inner"),
        )
        convergence_metrics = {
            "forks": count_if("is_fork"),
            "inner": count_if("is_inner"),
        }
        nodes, counts = materialize_counted(
            nodes, "nodes", temp_dir, **convergence_metrics
        )
        labels = nodes.select("id", "label")
        if not any(counts.values()):
            return labels
        # A small-star step is a no-op unless some node has at least two smaller neighbours.
        is_small_star = counts["forks"] > 0 and not is_small_star
        if is_small_star:
            edges = (
                skew_lookup_join(unique_edges.toDF("near", "id"), labels, "id")
                .select("near", "label")
                .union(labels)
            )
        else:
            edges = skew_lookup_join(
                unique_edges.toDF("id", "near"), labels, "id"
            ).select("near", "label")
