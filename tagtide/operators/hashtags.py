"""Extracting and counting hashtags."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.functions import text
from tagtide.functions.posts import text_contains
from tagtide.operators.lookup import Lookup
from tagtide.operators.ranking import most_frequent, rank_top_n


def extract_hashtag_occurrences(posts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per hashtag token with its ``position`` among all tokens, its ``tag`` and a ``bare`` flag.

    A tag is bare when it was written without trailing punctuation.
    """
    indexed_tokens = F.posexplode(text.tokens("text")).alias("index", "token")
    hashtag_tokens = (
        posts.filter(text_contains("#"))
        .select(*columns, indexed_tokens)
        .filter(F.col("token").startswith("#"))
    )
    return hashtag_tokens.withColumn("tag", F.explode(text.hashtags("token"))).select(
        *columns,
        (F.col("index") + 1).alias("position"),
        "tag",
        (F.col("tag") == text.strip_hash_prefix("token")).alias("bare")
    )


def explode_tag_uses(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per tag occurrence, with the given ``columns`` of its post."""
    return posts.select(F.explode(text.hashtags("text")).alias("tag"), *columns)


def explode_distinct_tags(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per distinct tag in each post, with the given ``columns`` of the post."""
    return posts.select(
        F.explode(text.distinct_hashtags("text")).alias("tag"), *columns
    )


def count_tags(posts: DataFrame) -> DataFrame:
    """Count each tag's occurrences as ``tag_count``, including duplicates within a post."""
    return explode_tag_uses(posts).groupBy("tag").agg(F.count("*").alias("tag_count"))


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum per-batch counts for each ``tag``."""
    return counts.groupBy("tag").agg(
        *(F.sum(name).alias(name) for name in counts.drop("tag").columns)
    )


def filter_popular_tags(
    counts: DataFrame, min_count: int = defaults.POPULAR_MIN_COUNT
) -> DataFrame:
    """Filter to tags with at least ``min_count`` occurrences."""
    return counts.filter(F.col("tag_count") >= min_count)


def build_tag_lookup(counts: DataFrame) -> Lookup:
    """Materialize tag counts as a lookup for joining to tag occurrences."""
    return Lookup.store(counts, "tag", "tag_count")


def popular_tags(
    posts: DataFrame, min_count: int = defaults.POPULAR_MIN_COUNT
) -> Lookup:
    """Build a lookup of the popular tags in the posts and their counts."""
    return build_tag_lookup(filter_popular_tags(count_tags(posts), min_count))


def top_tags(counts: DataFrame, limit: int = defaults.TOP_TAGS) -> DataFrame:
    """Return the most used tags with their ``rank``, breaking ties by tag in descending order."""
    return rank_top_n(counts, [F.desc("tag_count"), F.desc("tag")], limit)


def tag_usage(posts: DataFrame) -> DataFrame:
    """Count each tag's total occurrences, bare occurrences, posts and distinct accounts."""
    tag_arrays = {
        "tag_count": F.col("tags"),
        "bare_count": text.bare_hashtags("text"),
        "post_count": F.array_distinct("tags"),
    }
    exploded_tags = (
        posts.withColumn("tags", text.hashtags("text"))
        .select(
            "screen_name",
            F.posexplode(F.array(*tag_arrays.values())).alias("list", "tags"),
        )
        .select("screen_name", "list", F.explode("tags").alias("tag"))
    )
    account_tag_counts = exploded_tags.groupBy("tag", "screen_name").agg(
        *(
            F.count_if(F.col("list") == index).alias(name)
            for index, name in enumerate(tag_arrays)
        )
    )
    return account_tag_counts.groupBy("tag").agg(
        *(F.sum(name).alias(name) for name in tag_arrays),
        F.count("screen_name").alias("account_count")
    )


def summarize_thresholds(counts: DataFrame) -> DataFrame:
    """Count the tags that reach each power of ten and their share of all uses, to help tune the popularity threshold."""
    num_digits = F.length(F.col("tag_count").cast("string"))
    threshold_counts = (
        counts.withColumn("zeros", F.explode(F.sequence(F.lit(0), num_digits - 1)))
        .groupBy(F.pow(F.lit(10), "zeros").cast("long").alias("min_count"))
        .agg(F.count("*").alias("tag_total"), F.sum("tag_count").alias("occurrences"))
    )
    return threshold_counts.withColumn(
        "share", F.col("occurrences") / F.max("occurrences").over(Window.partitionBy())
    )


def find_case_variants(counts: DataFrame) -> DataFrame:
    """Find groups of tags that differ only by case, along with the most frequent spelling of each."""
    return (
        counts.groupBy(text.fold_case("tag").alias("folded"))
        .agg(
            F.sort_array(F.collect_list("tag")).alias("spellings"),
            F.sum("tag_count").alias("total_count"),
            most_frequent("tag", "tag_count").alias("main_tag"),
            F.max("tag_count").alias("main_count"),
        )
        .filter(F.array_size("spellings") > 1)
    )
