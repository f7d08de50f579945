"""Hashtag embeddings by random projection of the co-occurrence graph (FastRP: Chen et al., 2019).

Each tag is initialised with a pseudo-random vector, which is repeatedly replaced by the weighted sum of its
own and its neighbours' vectors. Tags with similar neighbourhoods end up with similar embeddings. Only joins
and aggregations are used, so the vocabulary does not need to fit on a single machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.vectors import dot
from tagtide.operators.links import TagLinks, both_directions, links_with_sizes
from tagtide.operators.lookup import Lookup
from tagtide.sources.scratch import materialize


def _random_vector(tag_col: str, vector_size: int) -> Column:
    return F.array(
        *(
            F.xxhash64(tag_col, F.lit(dimension)) / 2.0**63
            for dimension in range(vector_size)
        )
    )


def _aggregate_neighbour_vectors(edges: DataFrame, vector_size: int) -> DataFrame:
    """Return the L2-normalised weighted sum of ``vector`` over each tag's edges."""
    sums = F.array(
        *(
            F.sum(F.col("weight") * F.col("vector")[dimension])
            for dimension in range(vector_size)
        )
    )
    return (
        edges.groupBy("tag")
        .agg(F.max("posts").alias("post_count"), sums.alias("sums"))
        .withColumn("length", F.sqrt(dot("sums", "sums")))
        .select(
            "tag",
            "post_count",
            F.transform("sums", lambda value: value / F.col("length")).alias("vector"),
        )
    )


def embed_tags(
    tag_links: TagLinks, vector_size: int = 32, min_posts: int = 20, hops: int = 2
) -> DataFrame:
    """Compute a unit ``vector`` for each tag with at least ``min_posts`` posts, from neighbours within ``hops``."""
    cosine = F.col("shared_posts") / (F.sqrt("posts_a") * F.sqrt("posts_b"))
    links = links_with_sizes(tag_links).filter(
        F.least("posts_a", "posts_b") >= min_posts
    )
    neighbour_edges = both_directions(
        links.select("tag_a", "tag_b", cosine.alias("weight"))
    )
    self_loops = tag_links.tags.filter(F.col("posts") >= min_posts).select(
        "tag", F.col("tag").alias("neighbour"), F.lit(1.0).alias("weight"), "posts"
    )
    edges = materialize(
        neighbour_edges.unionByName(self_loops, allowMissingColumns=True)
    )
    vectors = _aggregate_neighbour_vectors(
        edges.withColumn("vector", _random_vector("neighbour", vector_size)),
        vector_size,
    )
    for _ in range(hops - 1):
        vector_lookup = Lookup.store(vectors, "tag", "post_count")
        vectors = _aggregate_neighbour_vectors(
            vector_lookup.attach(edges, "vector", on="neighbour"), vector_size
        )
    return vectors
