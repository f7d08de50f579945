"""Connected components and shortest paths."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.graph.base import Graph
from tagtide.operators.lookup import Lookup
from tagtide.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with,
)

# Breadth-first search keeps one table per level and compacts the older ones when this limit is exceeded.
_MAX_LEVEL_TABLES = 8


def _replace_with_roots(df: DataFrame, column: str, roots: Lookup) -> DataFrame:
    """Replace the ids in a column with their roots."""
    mapped = roots.attach(df, F.col("root").alias("mapped"), on=column, how="left")
    return mapped.withColumn(column, F.coalesce("mapped", column)).drop("mapped")


def find_roots(parent_pointers: DataFrame) -> Lookup:
    """Find each node's tree ``root`` and ``depth`` in a forest given as ``id`` and parent (``root``) pairs.

    Uses pointer jumping, so each iteration doubles the distance covered. Skewed parent ids are salted.
    """
    roots = Lookup.store(
        parent_pointers.select("id", "root", F.lit(1).alias("depth")), "id"
    )
    next_pointer = F.struct("root", "depth").alias("onwards")
    while True:
        jumped = roots.salted_for(roots.table, "root").attach(
            roots.table, next_pointer, on="root", how="left"
        )
        depth = F.col("depth") + F.coalesce("onwards.depth", F.lit(0))
        jumped = jumped.withColumns(
            {"root": F.coalesce("onwards.root", "root"), "depth": depth}
        )
        table, num_updated = materialize_with(jumped, F.count("onwards"))
        roots = roots.with_table(table.drop("onwards"))
        if not num_updated:
            return roots


def merge_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each member's ``root`` with the lowest id reachable over materialized ``src``, ``dst`` edges.

    The edges must be given in both directions. Each pass contracts every vertex into its lowest-id neighbour
    and continues on the much smaller contracted graph, so even a long chain needs only a
    logarithmic number of passes.
    """
    remaining_edges = not edges.isEmpty()
    while remaining_edges:
        lower_neighbours = edges.filter(F.col("dst") < F.col("src")).groupBy(
            F.col("src").alias("id")
        )
        roots = find_roots(lower_neighbours.agg(F.min("dst").alias("root")))
        members = _replace_with_roots(
            members, "root", roots.salted_for(members, "root")
        )
        if not roots.fits_broadcast:
            members = materialize(members)
        salted_roots = roots.salted_for(edges, "src")
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "src", salted_roots), "dst", salted_roots
        ).select("src", "dst")
        edges, remaining_edges = materialize_with_count(
            contracted.filter(F.col("src") != F.col("dst")).distinct()
        )
    return members


def find_component_roots(graph: Graph, edges: DataFrame) -> DataFrame:
    """Return each vertex ``id`` with its ``root``, the lowest id reachable over the given subset of edges."""
    return materialize(
        merge_components(
            graph.vertices.table.select("id", F.col("id").alias("root")), edges
        )
    )


def label_groups(graph: Graph, members: DataFrame, label: str) -> DataFrame:
    """Group vertices by ``label`` and return each ``name``, its ``group`` (lowest member name) and ``group_size``."""
    sizes = members.groupBy(label).agg(
        F.min("id").alias("id"), F.count("*").alias("group_size")
    )
    groups = Lookup.store(graph.with_names(sizes), label, "group_size")
    labelled = groups.attach(
        graph.with_names(members), F.col("name").alias("group"), "group_size"
    )
    return labelled.select("name", "group", "group_size")


def connected_components(graph: Graph) -> DataFrame:
    """Return each vertex's connected component as ``group``, named after its lowest member, and its ``group_size``."""
    return label_groups(graph, find_component_roots(graph, graph.edges), "root")


def shortest_paths_from(graph: Graph, seed: str) -> DataFrame:
    """Return every other vertex reachable from ``seed`` with its ``hops`` and lowest BFS predecessor, ``via``."""
    seed_vertex = graph.vertices.table.filter(F.col("name") == seed)
    levels = [
        seed_vertex.select(
            "id", F.lit(0).alias("hops"), F.lit(None).cast("long").alias("via_id")
        )
    ]
    with graph.iterating() as prepared_graph:
        while not levels[-1].isEmpty():
            neighbours = (
                prepared_graph.send(levels[-1], "hops")
                .groupBy(F.col("dst").alias("id"))
                .agg((F.min("hops") + 1).alias("hops"), F.min("src").alias("via_id"))
            )
            # The graph is undirected, so an already visited neighbour must be in one of the last two levels.
            levels.append(
                materialize(
                    neighbours.join(
                        reduce(DataFrame.union, levels[-2:]), "id", "left_anti"
                    )
                )
            )
            if len(levels) > _MAX_LEVEL_TABLES:
                levels[:-2] = [materialize(reduce(DataFrame.union, levels[:-2]))]
    visited = graph.with_names(reduce(DataFrame.union, levels))
    return graph.vertices.attach(
        visited, F.col("name").alias("via"), on="via_id"
    ).select("name", "hops", "via")
