"""Sessionization of each account's posts by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.dates import add_seconds, time_bucket
from tagtide.functions.posts import all_not_null

SESSION_GAP_SECONDS = 30 * 60


def build_session_events(posts: DataFrame) -> DataFrame:
    """Aggregate posts into one event per account, timestamp and post ID, with the row count as ``messages``."""
    valid_posts = posts.filter(all_not_null("screen_name", "created_at"))
    return valid_posts.groupBy("screen_name", "created_at", "post_id").agg(
        F.count("*").alias("messages")
    )


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return one row per account and session. Inactivity longer than ``gap_seconds`` starts a new session.

    Events in the same time bucket of width ``gap_seconds`` always share a session, so only one row per
    bucket is sorted, regardless of how often an account posts.
    """
    bucketed_events = events.withColumn("slot", time_bucket("created_at", gap_seconds))
    bucket_bounds = bucketed_events.groupBy("screen_name", "slot").agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
    )
    account_window = Window.partitionBy("screen_name").orderBy("slot")
    timeout_at = add_seconds(F.lag("last_at").over(account_window), gap_seconds)
    session_starts = bucket_bounds.withColumn(
        "opening",
        F.when(
            timeout_at.isNull() | (F.col("first_at") > timeout_at), F.col("first_at")
        ),
    ).select(
        "screen_name", "slot", F.max("opening").over(account_window).alias("started_at")
    )
    return (
        bucketed_events.join(session_starts, ["screen_name", "slot"])
        .groupBy("screen_name", "started_at")
        .agg(
            F.max("created_at").alias("ended_at"),
            F.sum("messages").alias("message_count"),
            F.count_distinct("post_id").alias("post_count"),
        )
    )
