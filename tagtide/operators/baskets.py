"""Tag baskets: per-post tag arrays used as the input to every co-occurrence analysis.

Pairs are generated within each post's array, never by self-joining posts. Identical arrays are
aggregated first, so spam that is posted a million times is exploded only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.functions import text
from tagtide.functions.posts import text_contains
from tagtide.operators.hashtags import filter_popular_tags, build_tag_lookup
from tagtide.operators.lookup import Lookup, get_shuffle_partitions
from tagtide.sources.scratch import materialize

# Baskets with more tags than this are pruned even when few tags would be filtered out.
LONG_BASKET_THRESHOLD = 24
# Pruned baskets are split into chunks of this many tags so that multiple tasks can explode them.
BASKET_CHUNK_SIZE = 64


def aggregate_baskets(posts: DataFrame, tags: Column, *keys: Column | str) -> DataFrame:
    """Group posts by ``keys`` and sorted ``tags`` array, counting the ``posts`` in each group."""
    posts_with_hash = posts.filter(text_contains("#"))
    return posts_with_hash.groupBy(*keys, F.sort_array(tags).alias("tags")).agg(
        F.count("*").alias("posts")
    )


def deduplicate_basket_tags(baskets: DataFrame) -> DataFrame:
    """Remove duplicate tags within each basket."""
    return baskets.withColumn("tags", F.array_distinct("tags"))


def count_basket_tags(baskets: DataFrame) -> DataFrame:
    """Count each tag's occurrences across all posts, ignoring trailing punctuation."""
    tags_text = F.concat(F.lit("#"), F.array_join("tags", " #"))
    tag_uses = baskets.select(F.explode(text.hashtags(tags_text)).alias("tag"), "posts")
    return tag_uses.groupBy("tag").agg(F.sum("posts").alias("tag_count"))


def build_popular_tag_lookup(
    baskets: DataFrame, min_count: int = defaults.POPULAR_MIN_COUNT
) -> Lookup:
    """Build a lookup of the popular tags in the baskets and their counts."""
    return build_tag_lookup(filter_popular_tags(count_basket_tags(baskets), min_count))


def count_tagged_posts(baskets: DataFrame) -> Column:
    """Return the number of posts with at least one tag, as a scalar subquery."""
    return baskets.filter(F.array_size("tags") > 0).agg(F.sum("posts")).scalar()


def is_long_basket() -> Column:
    """Return a predicate that is true for baskets with more than ``LONG_BASKET_THRESHOLD`` tags."""
    return F.array_size("tags") > LONG_BASKET_THRESHOLD


def thinned(baskets: DataFrame, wanted: Lookup) -> DataFrame:
    """Prune baskets to their distinct ``wanted`` tags and re-aggregate, since most differ only in rare tags.

    A small lookup is inlined in the query plan as a literal set. Otherwise tags are exploded before
    the join, to avoid shuffling whole arrays.
    """
    if wanted.few_keys is not None:
        pruned_baskets = deduplicate_basket_tags(
            _filter_tags_inline(baskets, wanted.few_keys)
        )
    else:
        pruned_baskets = _filter_tags_by_join(baskets, wanted)
    return pruned_baskets.groupBy(*baskets.drop("posts").columns).agg(
        F.sum("posts").alias("posts")
    )


def _filter_tags_by_join(baskets: DataFrame, wanted: Lookup) -> DataFrame:
    """Filter basket tags by joining to ``wanted``. Baskets are rescanned only if they have key columns to restore."""
    hashed_baskets = deduplicate_basket_tags(baskets).withColumn(
        "digest", F.unhex(F.sha2(text.join_tags("tags"), 224))
    )
    matched_tags = wanted.keep(
        hashed_baskets.select("digest", "posts", F.explode("tags").alias("tag")),
        on="tag",
    )
    tags = F.sort_array(F.collect_set("tag")).alias("tags")
    if baskets.drop("tags", "posts").columns:
        return hashed_baskets.drop("tags").join(
            matched_tags.groupBy("digest").agg(tags), "digest"
        )
    # Each exploded row carries its basket's post count, so the sum must be divided by the number of tags.
    pruned_baskets = matched_tags.groupBy("digest").agg(
        tags, F.sum("posts").alias("uses")
    )
    return pruned_baskets.withColumn("posts", F.expr("uses div array_size(tags)"))


def _filter_tags_inline(df: DataFrame, allowed_tags: list[str]) -> DataFrame:
    filtered_tags = F.filter("tags", lambda tag: tag.isin(allowed_tags))
    return df.withColumn("tags", filtered_tags).filter(F.array_size("tags") > 0)


def members_in_pieces(baskets: DataFrame) -> DataFrame:
    """Explode baskets to one row per ``tag`` with its zero-based index ``place``, chunking long ones across tasks."""
    chunks = baskets.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.array_size("tags"), F.lit(BASKET_CHUNK_SIZE))),
    )
    return (
        chunks.repartition(
            get_shuffle_partitions(baskets.sparkSession), *chunks.columns
        )
        .select(
            "*",
            F.posexplode(F.slice("tags", F.col("start") + 1, BASKET_CHUNK_SIZE)).alias(
                "place", "tag"
            ),
        )
        .withColumn("place", F.col("start") + F.col("place"))
        .drop("start")
    )


def _explode_basket_members(baskets: DataFrame, wanted: Lookup) -> DataFrame:
    """Explode baskets like ``members_in_pieces``, pruning only the long ones.

    Intended for when most tags are in ``wanted``, so pruning short baskets is not worth the cost.
    """
    short_basket_members = baskets.filter(~is_long_basket()).select(
        "*", F.posexplode("tags").alias("place", "tag")
    )
    return short_basket_members.unionByName(
        members_in_pieces(thinned(baskets.filter(is_long_basket()), wanted))
    )


def slice_tags_from(start_index: Column) -> Column:
    """Return the suffix of the ``tags`` array from the zero-based ``start_index``."""
    return F.slice("tags", start_index + 1, F.array_size("tags"))


def count_pairs(baskets: DataFrame, wanted: Lookup) -> DataFrame:
    """Count ``shared_posts`` per pair ``tag_a < tag_b``: exact if both are in ``wanted``, otherwise a lower bound."""
    return (
        _explode_basket_members(baskets.filter(F.array_size("tags") > 1), wanted)
        .select(
            F.col("tag").alias("tag_a"),
            F.explode(slice_tags_from(F.col("place") + 1)).alias("tag_b"),
            "posts",
        )
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("posts").alias("shared_posts"))
    )


def build_popular_baskets(
    posts: DataFrame,
    *columns: Column | str,
    min_count: int = defaults.POPULAR_MIN_COUNT,
    bare_only: bool = True,
) -> DataFrame:
    """Return ``columns`` and the popular ``tags`` of each post that has any, preserving order and duplicates.

    With ``bare_only``, tags written with trailing punctuation are excluded from the array, but still
    count towards popularity.
    """
    tags = text.raw_hashtags("text") if bare_only else text.hashtags("text")
    # Materialize to make the row IDs stable, so a task retry cannot assign an ID to a different post.
    indexed_posts = materialize(
        posts.filter(text_contains("#")).select(
            F.monotonically_increasing_id().alias("row_no"),
            *columns,
            tags.alias("tags"),
        )
    )
    popular_lookup = build_popular_tag_lookup(
        indexed_posts.withColumn("posts", F.lit(1)), min_count
    )
    return _filter_to_wanted_tags(indexed_posts, popular_lookup).select(
        indexed_posts.columns[1:]
    )


def _filter_to_wanted_tags(df: DataFrame, wanted: Lookup) -> DataFrame:
    """Filter the ``tags`` of rows keyed by ``row_no`` to ``wanted``, preserving order and dropping rows left empty."""
    if wanted.few_keys is not None:
        return _filter_tags_inline(df, wanted.few_keys)
    matched_tags = wanted.keep(
        df.select("row_no", F.posexplode("tags").alias("place", "tag"))
    )
    ordered_tags = F.sort_array(F.collect_list(F.struct("place", "tag")))["tag"]
    return df.drop("tags").join(
        matched_tags.groupBy("row_no").agg(ordered_tags.alias("tags")), "row_no"
    )


def build_post_tag_pairs(
    posts: DataFrame, min_count: int = defaults.POPULAR_MIN_COUNT
) -> DataFrame:
    """Return every ordered pair (``tag``, ``other``) of each post's bare popular tags, including self-pairs."""
    baskets = deduplicate_basket_tags(
        build_popular_baskets(posts, "post_id", min_count=min_count)
    )
    # Salt with the source partition ID so that duplicates of a post are not all shuffled to the same task.
    members = members_in_pieces(baskets.withColumn("origin", F.spark_partition_id()))
    return members.select("post_id", "tag", F.explode("tags").alias("other"))
