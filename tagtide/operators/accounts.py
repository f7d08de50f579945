"""Account activity metrics. Posts are pre-aggregated by day, week or timestamp before any per-account step."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.functions.dates import DAYS_PER_WEEK, day_range
from tagtide.functions.posts import post_day, post_week, all_not_null
from tagtide.operators.hashtags import explode_tag_uses
from tagtide.operators.ranking import most_frequent, rank_top_n
from tagtide.operators.running import with_running_aggregates
from tagtide.sources.scratch import materialize


def count_posts(posts: DataFrame) -> DataFrame:
    """Return the ``post_count`` per account, verified or not. Null screen names are grouped as one account."""
    return posts.groupBy("screen_name").agg(F.count("*").alias("post_count"))


def rank_most_active(counts: DataFrame, limit: int = defaults.TOP_ACTIVE) -> DataFrame:
    """Rank the top accounts by post count, breaking ties by screen name ascending, nulls first."""
    return rank_top_n(
        counts.select("screen_name", "post_count"),
        [F.desc("post_count"), "screen_name"],
        limit,
    )


def build_activity_ranking(
    posts: DataFrame, limit: int = defaults.TOP_ACTIVE
) -> DataFrame:
    """Return the most active accounts with their share of all posts."""
    counts = count_posts(posts)
    total_posts = counts.agg(F.sum("post_count")).scalar()
    return rank_most_active(counts, limit).withColumn(
        "post_share", F.col("post_count") / total_posts
    )


def _aggregate_activity(named_posts: DataFrame) -> DataFrame:
    daily_counts = named_posts.groupBy("screen_name", post_day()).agg(
        F.count("*").alias("posts"), F.count_if("verified").alias("verified_posts")
    )
    # Gaps and islands: the day number minus the row number is constant across consecutive days.
    streak_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("screen_name").orderBy("day")
    )
    streaks = (
        daily_counts.withColumn("streak", streak_id)
        .groupBy("screen_name", "streak")
        .agg(
            F.count("day").cast("int").alias("days"),
            F.sum("posts").alias("posts"),
            F.sum("verified_posts").alias("verified_posts"),
        )
    )
    return streaks.groupBy("screen_name").agg(
        F.sum("posts").alias("post_count"),
        F.sum("days").cast("int").alias("active_days"),
        F.max("days").alias("longest_streak"),
        (F.sum("verified_posts") > 0).alias("ever_verified"),
    )


def build_account_profiles(posts: DataFrame) -> DataFrame:
    """Return one row per account with its activity metrics and most frequent tag and country."""
    named_posts = posts.filter(all_not_null("screen_name"))
    tag_stats = (
        explode_tag_uses(named_posts, "screen_name")
        .groupBy("screen_name", "tag")
        .count()
        .groupBy("screen_name")
        .agg(
            F.count("*").alias("distinct_tags"),
            most_frequent("tag", "count").alias("top_tag"),
        )
    )
    main_countries = (
        named_posts.filter(all_not_null("country_code"))
        .groupBy("screen_name", "country_code")
        .count()
        .groupBy("screen_name")
        .agg(most_frequent("country_code", "count").alias("main_country"))
    )
    return (
        _aggregate_activity(named_posts)
        .join(tag_stats, "screen_name", "left")
        .join(main_countries, "screen_name", "left")
        .fillna(0, ["distinct_tags"])
    )


def build_verification_periods(posts: DataFrame) -> DataFrame:
    """Build each account's verification status history (SCD Type 2). The latest period is open-ended.

    All rows in a period share the same next timestamp with the opposite status, which becomes ``valid_to``.
    """
    statuses = (
        posts.filter(all_not_null("screen_name", "created_at", "verified"))
        .groupBy("screen_name", "created_at")
        .agg(F.bool_or("verified").alias("verified"), F.count("*").alias("posts"))
    )
    verified = F.col("verified")
    created_at = F.col("created_at")
    with_next_status = with_running_aggregates(
        statuses,
        "screen_name",
        -F.unix_micros(created_at),
        {
            "next_verified": (F.min, F.when(verified, created_at)),
            "next_unverified": (F.min, F.when(~verified, created_at)),
        },
    )
    valid_to = F.when(verified, F.col("next_unverified")).otherwise(
        F.col("next_verified")
    )
    return (
        with_next_status.groupBy("screen_name", valid_to.alias("valid_to"), "verified")
        .agg(F.min(created_at).alias("valid_from"), F.sum("posts").alias("post_count"))
        .select("screen_name", "valid_from", "valid_to", "verified", "post_count")
    )


def retention(posts: DataFrame) -> DataFrame:
    """Compute the share of each cohort that is active in each week. Cohorts are defined by week of first post."""
    account_weeks = (
        posts.filter(all_not_null("screen_name", "created_at"))
        .select("screen_name", post_week())
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("screen_name"))
        )
    )
    active_counts = materialize(
        account_weeks.groupBy("cohort_week", "week").agg(
            F.count("*").alias("active_accounts")
        )
    )
    cohorts = active_counts.filter(F.col("week") == F.col("cohort_week")).select(
        "cohort_week",
        F.col("active_accounts").alias("cohort_size"),
        active_counts.agg(F.max("week")).scalar().alias("last_week"),
    )
    week_spine = F.posexplode(
        day_range("cohort_week", "last_week", DAYS_PER_WEEK)
    ).alias("week_offset", "week")
    return (
        cohorts.select("cohort_week", "cohort_size", week_spine)
        .join(active_counts, ["cohort_week", "week"], "left")
        .fillna(0, ["active_accounts"])
        .select("cohort_week", "week_offset", "cohort_size", "active_accounts")
        .withColumn("retention", F.col("active_accounts") / F.col("cohort_size"))
    )
