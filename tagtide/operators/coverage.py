"""Completeness and timeliness metrics for the collected data, used to assess how reliable a trend is."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.dates import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    add_seconds,
    time_bucket,
    utc_hour,
)
from tagtide.functions.posts import all_not_null
from tagtide.operators.lookup import Lookup
from tagtide.sources.scratch import materialize


def describe_days(ingested_posts: DataFrame) -> DataFrame:
    """Compute summary statistics per ``day`` of an ingested table, for validating a load."""
    account_stats = ingested_posts.groupBy("day", "screen_name").agg(
        F.count("*").alias("posts"),
        F.count_if("verified").alias("verified_posts"),
        F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("text_chars"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return account_stats.groupBy("day").agg(
        F.sum("posts").alias("post_count"),
        F.count("screen_name").alias("account_count"),
        F.sum("verified_posts").alias("verified_posts"),
        F.sum("text_chars").alias("text_chars"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def find_collection_gaps(posts: DataFrame, min_hours: int = 1) -> DataFrame:
    """Find gaps of at least ``min_hours`` between consecutive posts, with the timestamps on either side.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last timestamps
    of each bucket are compared.
    """
    buckets = (
        posts.filter(all_not_null("created_at"))
        .groupBy(time_bucket("created_at", min_hours * SECONDS_PER_HOUR))
        .agg(
            F.min("created_at").alias("resumed_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    gaps = buckets.select(
        F.lag("last_at").over(Window.orderBy("last_at")).alias("silent_since"),
        "resumed_at",
    )
    gap_hours = (F.unix_micros("resumed_at") - F.unix_micros("silent_since")) / (
        SECONDS_PER_HOUR * MICROS_PER_SECOND
    )
    return gaps.withColumn("hours", gap_hours).filter(F.col("hours") >= min_hours)


def get_max_time_per_delivery(feed: DataFrame) -> DataFrame:
    """Return the maximum ``created_at`` for each ``delivery``."""
    return feed.groupBy("delivery").agg(F.max("created_at").alias("created_at"))


def with_prior_max_time(feed: DataFrame, delivery_max_times: DataFrame) -> DataFrame:
    """Add ``newest_before``, the maximum event time across all earlier deliveries, to each message.

    ``delivery_max_times`` is the materialized output of ``get_max_time_per_delivery``.
    """
    preceding_window = Window.orderBy("delivery").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_max_times = delivery_max_times.select(
        "delivery", F.max("created_at").over(preceding_window).alias("newest_before")
    )
    return Lookup.measure(prior_max_times, "delivery").attach(feed, "newest_before")


def is_late(lateness_hours: int) -> Column:
    """Flag messages whose hour ended at least ``lateness_hours`` before ``newest_before``, or with no timestamp."""
    closed_at = add_seconds(
        utc_hour("created_at"), (1 + lateness_hours) * SECONDS_PER_HOUR
    )
    return F.coalesce(closed_at <= F.col("newest_before"), ~all_not_null("created_at"))


def summarize_lateness(
    feed: DataFrame, thresholds: Sequence[int] = (0, 1, 6, 24, 72, 168, 720)
) -> DataFrame:
    """Count the messages that would be late under each threshold, in hours, to help tune the allowed lateness."""
    messages = with_prior_max_time(feed, materialize(get_max_time_per_delivery(feed)))
    late_counts = [
        F.struct(
            F.lit(hours).alias("lateness_hours"),
            F.count_if(is_late(hours)).alias("late_posts"),
        )
        for hours in thresholds
    ]
    return (
        messages.agg(
            F.array(*late_counts).alias("outcomes"), F.count("*").alias("messages")
        )
        .select(F.inline("outcomes"), "messages")
        .select(
            "lateness_hours",
            "late_posts",
            F.try_divide("late_posts", "messages").alias("late_share"),
        )
    )
