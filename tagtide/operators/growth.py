"""Follower growth of verified accounts between their first and last posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.functions.posts import follower_change, observation, all_not_null
from tagtide.operators.accounts import rank_most_active
from tagtide.operators.hashtags import popular_tags, explode_tag_uses
from tagtide.operators.ranking import rank_top_n
from tagtide.operators.running import summarize_distribution
from tagtide.sources.scratch import materialize

_OBSERVATION_TYPE = "struct<created_at timestamp, followers_count bigint>"
SUMMARY_SCHEMA = f"screen_name string, post_count bigint, first {_OBSERVATION_TYPE}, last {_OBSERVATION_TYPE}"


def verified_posts(posts: DataFrame) -> DataFrame:
    """Filter to posts flagged as verified. The flag can vary between posts from the same account."""
    return posts.filter(F.col("verified"))


def summarize_accounts(posts: DataFrame) -> DataFrame:
    """Compute each account's ``post_count`` and ``first`` and ``last`` verified observations in a single pass.

    Observations are ordered by timestamp, then follower count, nulls first, so on a timestamp tie
    ``first`` takes the smaller count and ``last`` the larger. Null screen names are grouped as one
    account. Also supports streaming DataFrames.
    """
    verified_observation = F.when(F.col("verified"), observation())
    return posts.groupBy("screen_name").agg(
        F.count("*").alias("post_count"),
        F.min(verified_observation).alias("first"),
        F.max(verified_observation).alias("last"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge per-batch summaries into one overall summary per account."""
    return summaries.groupBy("screen_name").agg(
        F.sum("post_count").alias("post_count"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


def with_gain(summaries: DataFrame) -> DataFrame:
    """Flatten the two observation structs and add ``followers_gained``, the last count minus the first."""
    return summaries.select(
        "screen_name",
        "post_count",
        F.col("first.created_at").alias("first_at"),
        F.col("first.followers_count").alias("start_count"),
        F.col("last.created_at").alias("last_at"),
        F.col("last.followers_count").alias("end_count"),
        follower_change("last.followers_count", "first.followers_count").alias(
            "followers_gained"
        ),
    )


def filter_verified_gains(summaries: DataFrame) -> DataFrame:
    """Apply ``with_gain`` to accounts with a non-null screen name and at least one verified post."""
    return with_gain(summaries.filter(all_not_null("screen_name", "first")))


def rank_top_gainers(gains: DataFrame, limit: int = defaults.TOP_GAINERS) -> DataFrame:
    """Rank the top accounts by follower gain. Negative gains are included, and nulls sort last."""
    sort_order = [F.desc_nulls_last("followers_gained"), "screen_name"]
    return rank_top_n(
        gains.select("screen_name", "followers_gained"), sort_order, limit
    )


def join_gainers_with_activity(
    summaries: DataFrame,
    gainers: int = defaults.TOP_GAINERS,
    active: int = defaults.TOP_ACTIVE,
) -> DataFrame:
    """Return the top gainers with ``post_count``, which is null unless they are among the most active accounts.

    ``summaries`` is scanned twice, so pass a materialized DataFrame.
    """
    most_active = rank_most_active(summaries, active).drop("rank")
    return rank_top_gainers(filter_verified_gains(summaries), gainers).join(
        most_active, "screen_name", "left"
    )


def with_activity_flag(gainers: DataFrame, most_active: DataFrame) -> DataFrame:
    """Add ``is_active`` to ranked gainers: 1 if the account is in ``most_active``, otherwise 0."""
    is_active = all_not_null("post_count").cast("int").alias("is_active")
    ranking = gainers.join(most_active.drop("rank"), "screen_name", "left")
    return ranking.select("rank", "screen_name", "followers_gained", is_active)


def build_growth_ranking(
    summaries: DataFrame,
    gainers: int = defaults.TOP_GAINERS,
    active: int = defaults.TOP_ACTIVE,
) -> DataFrame:
    """Build the follower report from materialized summaries: top gainers, with ``is_active`` 1 for top posters."""
    return with_activity_flag(
        rank_top_gainers(filter_verified_gains(summaries), gainers),
        rank_most_active(summaries, active),
    )


def follower_growth(
    posts: DataFrame,
    gainers: int = defaults.TOP_GAINERS,
    active: int = defaults.TOP_ACTIVE,
) -> DataFrame:
    """Build the follower report with a single scan of the posts."""
    return build_growth_ranking(materialize(summarize_accounts(posts)), gainers, active)


def compare_gains(old_summaries: DataFrame, new_summaries: DataFrame) -> DataFrame:
    """Return each account's current activity and gain alongside its ``previous_gain``."""
    previous_gains = with_gain(old_summaries).select(
        "screen_name", F.col("followers_gained").alias("previous_gain")
    )
    return (
        with_gain(new_summaries)
        .drop("first_at", "last_at")
        .join(previous_gains, "screen_name", "left")
    )


def summarize_gain_by_activity(posts: DataFrame) -> DataFrame:
    """Summarize the gains of verified accounts, bucketed by post count in powers of two."""
    min_posts = (
        F.pow(F.lit(2), F.length(F.bin("post_count")) - 1)
        .cast("long")
        .alias("min_posts")
    )
    gains = filter_verified_gains(summarize_accounts(posts)).select(
        min_posts, "followers_gained"
    )
    return summarize_distribution(gains, "min_posts", "followers_gained").toDF(
        "min_posts", "account_count", "mean_gain", "median_gain", "gainer_share"
    )


def count_gainer_tag_users(
    posts: DataFrame,
    gainers: int = defaults.TOP_GAINERS,
    min_count: int = defaults.POPULAR_MIN_COUNT,
) -> DataFrame:
    """Count how many top gainers and how many other verified accounts use each popular tag."""
    gains = filter_verified_gains(summarize_accounts(verified_posts(posts)))
    verified_accounts = materialize(gains.select("screen_name", "followers_gained"))
    popular_lookup = popular_tags(posts, min_count)
    user_counts = (
        popular_lookup.keep(explode_tag_uses(posts, "screen_name").distinct())
        .join(verified_accounts, "screen_name", "left_semi")
        .join(rank_top_gainers(verified_accounts, gainers), "screen_name", "left")
        .groupBy("tag")
        .agg(
            F.count("rank").alias("gainer_users"),
            F.count_if(~all_not_null("rank")).alias("other_users"),
        )
    )
    total_accounts = verified_accounts.agg(F.count("*")).scalar()
    total_gainers = F.least(total_accounts, F.lit(gainers))
    return (
        popular_lookup.table.select("tag")
        .join(user_counts, "tag", "left")
        .fillna(0)
        .withColumn("gainer_share", F.try_divide("gainer_users", total_gainers))
        .withColumn(
            "other_share", F.try_divide("other_users", total_accounts - total_gainers)
        )
    )
