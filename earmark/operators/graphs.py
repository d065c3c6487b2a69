"""Graph operators that converge in a logarithmic number of iterations, regardless of graph depth.

Each iteration is materialized to scratch storage, which truncates the query plan and limits
recomputation after an executor failure to one iteration.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.operators.joins import lookup_join
from earmark.sources.scratch import materialize


def ancestors(parents: DataFrame) -> DataFrame:
    """Return the ``(node, ancestor, distance)`` transitive closure, given one ``(node, parent)`` row per node.

    A node is its own ancestor at distance 0. Null parents, missing parent rows and cycles are allowed.
    Uses path doubling: each iteration appends the known path of the farthest known ancestor.
    """
    initial_paths = parents.selectExpr(
        "node", "stack(2, node, 0, nullif(parent, node), 1) AS (ancestor, distance)"
    )
    paths = initial_paths.filter(F.col("ancestor").isNotNull())
    max_distance = 1
    while True:
        is_frontier = F.col("distance") == max_distance
        paths = materialize(paths, "ancestors")
        if paths.filter(is_frontier).isEmpty():
            return paths
        next_hops = paths.filter(F.col("distance") > 0).withColumnRenamed("node", "via")
        extended = lookup_join(
            paths.filter(is_frontier).selectExpr("node", "ancestor AS via"),
            next_hops,
            "via",
            "inner",
        )
        paths = (
            paths.unionByName(
                extended.select(
                    "node",
                    "ancestor",
                    (F.col("distance") + max_distance).alias("distance"),
                )
            )
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        max_distance *= 2


def aggregate_to_root(
    forest: DataFrame, node_col: str, parent_col: str, merge_exprs: Mapping[str, Column]
) -> DataFrame:
    """Aggregate values along each node's path to its root, without enumerating the path.

    ``merge_exprs`` maps each value column to an associative expression that combines the value of one
    path segment with that of the segment above it, exposed as ``above_<column>``. Each iteration
    doubles the segment length. Every parent must have a row, and the graph must be acyclic.
    """
    is_pending = F.col("_next").isNotNull()
    df = forest.withColumn("_next", F.col(parent_col))
    completed_dfs: list[DataFrame] = []
    while True:
        df = materialize(df, "paths")
        all_nodes = reduce(DataFrame.unionByName, completed_dfs, df)
        if df.filter(is_pending).isEmpty():
            return all_nodes.drop("_next")
        completed_dfs.append(df.filter(~is_pending))
        ancestor_values = all_nodes.selectExpr(
            f"{node_col} AS _next",
            *(f"{name} AS above_{name}" for name in [*merge_exprs, "_next"]),
        )
        merged_cols = {
            name: expr.cast(forest.schema[name].dataType)
            for name, expr in merge_exprs.items()
        }
        df = (
            lookup_join(df.filter(is_pending), ancestor_values, "_next", "inner")
            .withColumns({**merged_cols, "_next": F.col("above__next")})
            .select(df.columns)
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected ``(a, b)`` edges, labelling each component with one of its nodes.

    Nodes without an edge to another node are omitted. Uses randomised contraction (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020): each node takes the label of
    its neighbour with the lowest hash, which shrinks the graph by a constant factor per iteration.
    Only aggregations and lookup joins are used, so there is no limit on node degree.
    """
    label_history = []
    while True:
        unique_edges = (
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        unique_edges = materialize(unique_edges, "links")
        if unique_edges.isEmpty():
            break
        neighbours = unique_edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, neighbour)"
        )
        # Reusing a seed for two iterations collapses a star of any size; a new seed would only halve it each time.
        priority = F.struct(
            F.xxhash64(F.lit(len(label_history) // 2), "neighbour"), "neighbour"
        )
        labels = neighbours.groupBy("node").agg(
            F.min(priority)["neighbour"].alias("component")
        )
        label_history.append(labels)
        relabelled = lookup_join(
            lookup_join(unique_edges, labels.toDF("a", "new_a"), "a", "inner"),
            labels.toDF("b", "new_b"),
            "b",
            "inner",
        )
        edges = relabelled.selectExpr("new_a AS a", "new_b AS b")

    components = unique_edges.toDF("node", "component")
    for labels in reversed(label_history):
        resolved = lookup_join(
            labels, components.toDF("component", "final"), "component"
        )
        components = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components
