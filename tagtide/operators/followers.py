"""Follower count time series. Each post is one observation of its account's follower count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.functions.dates import SECONDS_PER_HOUR, add_seconds
from tagtide.functions.posts import (
    follower_change,
    observation,
    post_day,
    post_week,
    all_not_null,
)
from tagtide.operators.growth import rank_top_gainers, verified_posts
from tagtide.operators.hashtags import popular_tags, explode_tag_uses
from tagtide.operators.ranking import rank_top_n_per_group
from tagtide.operators.running import summarize_distribution, with_running_aggregates


def _filter_valid_observations(posts: DataFrame) -> DataFrame:
    return posts.filter(all_not_null("screen_name", "created_at", "followers_count"))


def get_follower_readings(posts: DataFrame) -> DataFrame:
    """Deduplicate observations by account and timestamp, keeping the maximum follower count."""
    by_timestamp = _filter_valid_observations(posts).groupBy(
        "screen_name", "created_at"
    )
    return by_timestamp.agg(F.max("followers_count").alias("followers_count"))


def build_daily_series(posts: DataFrame) -> DataFrame:
    """Return each verified account's daily closing count, forward-filled from its first observation to its last."""
    closing_counts = (
        _filter_valid_observations(verified_posts(posts))
        .groupBy("screen_name", post_day())
        .agg(F.max(observation())["followers_count"].alias("followers"))
    )
    account_window = Window.partitionBy("screen_name").orderBy("day")
    intervals = closing_counts.withColumns(
        {
            "change": follower_change(
                "followers", F.lag("followers").over(account_window)
            ),
            "days": F.coalesce(
                F.datediff(F.lead("day").over(account_window), "day"), F.lit(1)
            ),
        }
    )
    is_observed = F.col("age") == 0
    return intervals.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    ).select(
        "screen_name",
        F.date_add("day", "age").alias("day"),
        "followers",
        is_observed.alias("observed"),
        F.when(is_observed, F.col("change")).otherwise(0).alias("daily_change"),
    )


def rank_weekly_movers(posts: DataFrame, limit: int = 100) -> DataFrame:
    """Rank each week's largest follower gains (``up``) and losses (``down``) among verified accounts."""
    weekly_counts = (
        _filter_valid_observations(verified_posts(posts))
        .groupBy(post_week(), "screen_name")
        .agg(
            F.min(observation())["followers_count"].alias("opening"),
            F.max(observation())["followers_count"].alias("closing"),
        )
    )
    gain = follower_change("closing", "opening")
    opening = F.col("opening")
    changes = weekly_counts.filter(gain != 0).select(
        "week",
        F.when(gain > 0, "up").otherwise("down").alias("direction"),
        "screen_name",
        gain.alias("followers_gained"),
        F.when(opening > 0, gain / opening).alias("growth_rate"),
    )
    return rank_top_n_per_group(
        changes,
        ["week", "direction"],
        [F.abs("followers_gained").desc(), "screen_name"],
        limit,
    )


def detect_follower_jumps(
    posts: DataFrame, min_change: int = 100, min_percent: int = 20
) -> DataFrame:
    """Find readings that differ from the account's previous one by at least both ``min_change`` and ``min_percent``."""
    with_previous = with_running_aggregates(
        get_follower_readings(posts),
        "screen_name",
        F.unix_micros("created_at"),
        {"previous": (F.max, observation())},
        strictly_before=True,
    )
    previous_count = F.col("previous.followers_count")
    previous_decimal = previous_count.cast("decimal(20, 0)")
    abs_change = F.abs(F.col("followers_count") - previous_decimal)
    return with_previous.filter(
        (abs_change >= min_change)
        & (abs_change * 100 >= F.abs(previous_decimal) * min_percent)
    ).select(
        "screen_name",
        "created_at",
        "followers_count",
        F.col("previous.created_at").alias("previous_at"),
        previous_count.alias("previous_count"),
        follower_change("followers_count", previous_count).alias("jump"),
    )


def rank_robust_gainers(
    posts: DataFrame, sample_size: int = 3, limit: int = defaults.TOP_GAINERS
) -> DataFrame:
    """Rank the top verified gainers using medians, so that a single outlier cannot determine a gain.

    The start and end counts are the medians of an account's first and last ``sample_size`` readings;
    ``sample_size`` must be odd. Accounts with too few readings for two disjoint samples are excluded.
    """
    # Emit each reading twice, the second time with a negated timestamp, so one top-N covers both ends.
    micros = F.unix_micros("created_at")
    bidirectional_readings = get_follower_readings(verified_posts(posts)).select(
        "screen_name",
        "followers_count",
        F.posexplode(F.array(micros, -micros)).alias("end", "time"),
    )
    endpoint_medians = (
        rank_top_n_per_group(
            bidirectional_readings, ["screen_name", "end"], ["time"], sample_size
        )
        .groupBy("screen_name", "end")
        .agg(
            F.get(
                F.sort_array(F.collect_list("followers_count")), sample_size // 2
            ).alias("middle"),
            F.max("time").alias("innermost"),
        )
    )
    start_count, end_count = (
        F.max(F.when(F.col("end") == endpoint, F.col("middle"))) for endpoint in (0, 1)
    )
    gains = endpoint_medians.groupBy("screen_name").agg(
        follower_change(end_count, start_count).alias("followers_gained"),
        (F.sum("innermost") < 0).alias("apart"),
    )
    return rank_top_gainers(gains.filter("apart"), limit)


def compute_change_after_adoption(
    posts: DataFrame, min_count: int = defaults.POPULAR_MIN_COUNT, hours: int = 168
) -> DataFrame:
    """Summarize, per popular tag, the follower change in the ``hours`` after each account first used it.

    This is an as-of join: the start and end of each period are unioned into the account's timeline
    and matched to the latest reading at or before them.
    """
    valid_posts = posts.filter(all_not_null("screen_name", "created_at"))
    tag_uses = explode_tag_uses(valid_posts, "screen_name", "created_at")
    first_uses = tag_uses.groupBy("tag", "screen_name").agg(
        F.min("created_at").alias("adopted_at")
    )
    adoptions = popular_tags(posts, min_count).keep(first_uses)
    period_bounds = F.array(
        "adopted_at", add_seconds("adopted_at", hours * SECONDS_PER_HOUR)
    )
    boundary_rows = adoptions.select(
        "tag", "screen_name", F.explode(period_bounds).alias("created_at")
    )
    # Any post could start a period, so three columns approximate the timeline without scanning the text column.
    approx_timeline = (
        valid_posts.select(
            "screen_name", F.col("created_at").alias("adopted_at"), "followers_count"
        )
        .withColumn("created_at", F.explode(period_bounds))
        .withColumn(
            "followers_count",
            F.when(
                F.col("created_at") == F.col("adopted_at"), F.col("followers_count")
            ),
        )
    )
    timeline = with_running_aggregates(
        get_follower_readings(posts).unionByName(
            boundary_rows, allowMissingColumns=True
        ),
        "screen_name",
        F.unix_micros("created_at"),
        {"latest": (F.max, F.when(all_not_null("followers_count"), observation()))},
        outline=approx_timeline,
    )
    observed_at = F.col("latest.created_at")
    latest_count = F.col("latest.followers_count")
    # The boundaries match different readings only if there is one at or before the start and another within the period.
    changes = (
        timeline.filter(all_not_null("tag"))
        .groupBy("tag", "screen_name")
        .agg(
            follower_change(
                F.max_by(latest_count, observed_at), F.min_by(latest_count, observed_at)
            ).alias("change"),
            (F.min(observed_at) < F.max(observed_at)).alias("ends_differ"),
        )
        .filter("ends_differ")
    )
    return (
        summarize_distribution(changes, "tag", "change")
        .drop("positive_share")
        .toDF("tag", "account_count", "mean_change", "median_change")
    )
