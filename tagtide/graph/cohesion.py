"""Local cohesion metrics: triangle counts, clustering coefficients and k-core decomposition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.graph.base import STEPS_PER_TABLE, Graph
from tagtide.operators.lookup import Lookup
from tagtide.sources.scratch import materialize_with


def higher_degree_neighbours(graph: Graph) -> Lookup:
    """Build an adjacency list from each vertex ``src`` to its ``higher``-degree neighbours, breaking ties by id.

    With m edges, no list is longer than sqrt(2m). Most edges point to hubs, whose own lists are short or
    absent, so the skewed keys to salt are derived from the graph rather than from this table.
    """
    edge_degrees = graph.vertices.attach(graph.edges, "degree", on="src")
    edge_degrees = graph.vertices.attach(
        edge_degrees, F.col("degree").alias("dst_degree"), on="dst"
    )
    degree_diff = F.col("dst_degree") - F.col("degree")
    oriented_edges = edge_degrees.filter(
        (degree_diff > 0) | ((degree_diff == 0) & (F.col("src") < F.col("dst")))
    )
    adjacency = Lookup.store(
        oriented_edges.groupBy("src").agg(F.collect_list("dst").alias("higher")), "src"
    )
    return adjacency.weighted_by(graph.vertices.table, "id", "degree")


def triangle_counts(graph: Graph) -> DataFrame:
    """Compute each vertex's ``degree``, number of ``triangles`` and local ``clustering`` coefficient.

    Edges are oriented from lower to higher degree, so each triangle is found once, at the edge between
    its two lowest-ranked vertices.
    """
    adjacency = higher_degree_neighbours(graph)
    edges = adjacency.table.withColumn("dst", F.explode("higher"))
    common_neighbours = F.coalesce(F.array_intersect("higher", "beyond"), F.array())
    edge_triangles = adjacency.attach(
        edges, F.col("higher").alias("beyond"), on="dst", how="left"
    ).select(F.concat(F.array("src", "dst"), common_neighbours).alias("corners"))
    # Both endpoints belong to all of the edge's triangles; each common neighbour belongs to exactly one.
    num_triangles = F.when(F.col("place") < 2, F.array_size("corners") - 2).otherwise(1)
    counts = (
        edge_triangles.select(
            "corners", F.posexplode_outer("corners").alias("place", "id")
        )
        .groupBy("id")
        .agg(F.sum(num_triangles).alias("triangles"))
    )
    degree = F.col("degree")
    clustering = F.when(
        degree > 1, F.col("triangles") / (degree * (degree - 1) / 2)
    ).otherwise(0.0)
    return graph.with_names(counts, "degree").select(
        "name",
        degree.cast("int").alias("degree"),
        "triangles",
        clustering.alias("clustering"),
    )


def _tighten_core_bounds(graph: Graph, bounds: DataFrame) -> DataFrame:
    """Compute each vertex's h-index: the largest k such that k of its neighbours have a bound of at least k."""
    histogram = (
        graph.send(bounds, "bound").groupBy(F.col("dst").alias("id"), "bound").count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("id").orderBy(F.desc("bound"))
    )
    return (
        histogram.select("id", F.least("bound", cumulative_count).alias("bound"))
        .groupBy("id")
        .agg(F.max("bound").alias("bound"))
    )


def core_numbers(graph: Graph) -> DataFrame:
    """Compute each vertex's ``degree`` and exact ``core_number``.

    Degrees serve as initial upper bounds, which are tightened until they converge (Montresor et al., 2013).
    """
    bounds = graph.vertices.table.select("id", F.col("degree").alias("bound"))
    total, prev_total = 0, None
    with graph.iterating() as prepared_graph:
        while total != prev_total:
            prev_total = total
            for _ in range(STEPS_PER_TABLE):
                bounds = _tighten_core_bounds(prepared_graph, bounds)
            bounds, total = materialize_with(
                bounds, F.coalesce(F.sum("bound"), F.lit(0))
            )
    return graph.with_names(bounds, "degree").select(
        "name",
        F.col("degree").cast("int").alias("degree"),
        F.col("bound").cast("int").alias("core_number"),
    )
