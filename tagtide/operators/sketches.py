"""Approximate aggregations using bounded-size, mergeable sketches, for when exact results shuffle too much data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.functions.dates import DAYS_PER_WEEK
from tagtide.functions.posts import post_day, all_not_null
from tagtide.operators.hashtags import (
    count_tags,
    popular_tags,
    build_tag_lookup,
    explode_tag_uses,
    explode_distinct_tags,
    top_tags,
)
from tagtide.operators.ranking import build_pairwise_comparisons
from tagtide.operators.tag_series import filter_attributed_posts
from tagtide.sources.scratch import materialize

# 2^13 registers or retained hashes give a standard error of about 1.1%.
SKETCH_BITS = 13
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Sketches with few grouping keys are pre-merged in this many groups, so no task receives one from every other task.
NUM_MERGE_GROUPS = 256


def _account_hash() -> Column:
    """Hash the screen name, because sketches ignore empty strings, which are valid names."""
    return F.xxhash64("screen_name")


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", F.spark_partition_id() % NUM_MERGE_GROUPS)


def _estimate_distinct(sketch: Column | str) -> Column:
    """Estimate the distinct count. The self-union forces a register-only estimate, independent of row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def _build_daily_sketches(tag_uses: DataFrame) -> DataFrame:
    return tag_uses.groupBy("tag", "day").agg(
        F.count("*").alias("post_count"),
        F.hll_sketch_agg(_account_hash(), SKETCH_BITS).alias("audience"),
    )


def estimate_daily_users(posts: DataFrame) -> DataFrame:
    """Return the exact post count and a HyperLogLog estimate of distinct accounts per tag and day."""
    sketches = _build_daily_sketches(
        explode_distinct_tags(filter_attributed_posts(posts), post_day(), "screen_name")
    )
    return sketches.select(
        "tag", "day", "post_count", _estimate_distinct("audience").alias("approx_users")
    )


def audience_sketches(
    posts: DataFrame, min_count: int = defaults.POPULAR_MIN_COUNT
) -> DataFrame:
    """Build one HyperLogLog sketch of at most 8 KiB per popular tag and day, as ``audience``."""
    tag_uses = explode_distinct_tags(
        filter_attributed_posts(posts), post_day(), "screen_name"
    )
    return (
        popular_tags(posts, min_count)
        .keep(_build_daily_sketches(tag_uses))
        .drop("post_count")
    )


def estimate_reach(sketches: DataFrame, days: int = DAYS_PER_WEEK) -> DataFrame:
    """Estimate each tag's distinct accounts over a trailing window of ``days`` days, using only daily sketches."""
    trailing_window = (
        Window.partitionBy("tag")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    merged = sketches.withColumn(
        "audience", F.hll_union_agg("audience").over(trailing_window)
    )
    return merged.select(
        "tag", "day", _estimate_distinct("audience").alias("approx_week_users")
    )


def estimate_heavy_hitters(posts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the tags with at least ``min_share`` of all occurrences, using a fixed-size frequent-items sketch.

    Counts are never underestimated, and are overestimated by less than ``min_share / 2`` of the total. There
    are therefore no false negatives, and no tag with less than half of ``min_share`` is returned.
    """
    max_items_tracked = math.ceil(8 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        _with_merge_group(explode_tag_uses(posts))
        .groupBy("merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("tag"), F.lit(max_items_tracked)
            ).alias("sketch"),
            F.count("*").alias("uses"),
        )
    )
    merged = partial_sketches.groupBy(F.lit(True).alias("everything")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("uses").alias("total_count"),
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    return (
        merged.select(F.inline(estimates), "total_count")
        .toDF("tag", "approx_count", "total_count")
        .filter(F.col("approx_count") / F.col("total_count") >= min_share)
    )


def estimate_follower_quantiles(
    posts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the author's follower count across posts, grouped by day and ``verified``."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("followers_count", fractions, QUANTILE_ACCURACY)
    return (
        posts.filter(all_not_null("created_at", "followers_count"))
        .groupBy(post_day(), "verified")
        .agg(
            F.count("*").alias("post_count"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_audience_overlap(posts: DataFrame, limit: int = 50) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of the ``limit`` most used tags.

    Theta sketches support intersection, which is far more accurate than inclusion-exclusion on distinct estimates.
    """
    top_tag_lookup = build_tag_lookup(top_tags(count_tags(posts), limit))
    account_hash = F.when(all_not_null("screen_name"), _account_hash())
    sketches = materialize(
        _with_merge_group(
            top_tag_lookup.keep(explode_distinct_tags(posts, "screen_name"))
        )
        .groupBy("tag", "merge_group")
        .agg(F.theta_sketch_agg(account_hash, SKETCH_BITS).alias("audience"))
        .groupBy("tag")
        .agg(F.theta_union_agg("audience", SKETCH_BITS).alias("audience"))
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.audience", "b.audience")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.audience", "b.audience", SKETCH_BITS)
    )
    return build_pairwise_comparisons(sketches, limit, "tag").select(
        F.col("a.tag").alias("tag_a"),
        F.col("b.tag").alias("tag_b"),
        F.least(intersection_size, union_size).alias("approx_both"),
        union_size.alias("approx_either"),
    )
