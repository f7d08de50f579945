"""Daily hashtag time series. Windows run over daily aggregates, so their size is bounded by the number of days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.functions.dates import DAYS_PER_WEEK
from tagtide.functions.posts import post_day, all_not_null
from tagtide.functions.vectors import dot, total
from tagtide.operators.hashtags import (
    count_tags,
    filter_popular_tags,
    build_tag_lookup,
    explode_tag_uses,
    explode_distinct_tags,
    top_tags,
)
from tagtide.operators.lookup import Lookup
from tagtide.operators.ranking import (
    build_pairwise_comparisons,
    most_frequent,
    rank_top_n_per_group,
)
from tagtide.operators.trends import count_daily_users, with_rolling_average
from tagtide.sources.scratch import materialize


def filter_attributed_posts(posts: DataFrame) -> DataFrame:
    """Keep posts with a non-null timestamp and account."""
    return posts.filter(all_not_null("created_at", "screen_name"))


def count_daily_tag_users(posts: DataFrame) -> DataFrame:
    """Count distinct accounts per ``tag`` and ``day`` as ``user_count``."""
    return count_daily_users(
        explode_tag_uses(filter_attributed_posts(posts), "created_at", "screen_name"),
        "tag",
    )


def compute_trends_by_country(
    posts: DataFrame, preceding: int = defaults.PRECEDING_ROWS
) -> DataFrame:
    """Compute daily distinct accounts and their rolling average per tag and country."""
    located_posts = posts.filter(all_not_null("created_at", "country_code"))
    daily = count_daily_users(
        explode_tag_uses(located_posts, "country_code", "created_at", "screen_name"),
        "tag",
        "country_code",
    )
    return with_rolling_average(daily, "tag", "country_code", preceding=preceding)


def summarize_tag_lifecycle(posts: DataFrame) -> DataFrame:
    """Return each tag's first and last use, first account, number of active days and peak day."""
    uses = explode_distinct_tags(
        posts.filter(all_not_null("created_at")), "created_at", "screen_name"
    )
    sort_key = F.struct(
        "created_at", F.col("screen_name").isNull().alias("unnamed"), "screen_name"
    )
    daily = uses.groupBy("tag", post_day()).agg(
        F.min(sort_key).alias("opening"),
        F.max("created_at").alias("last_at"),
        F.count("*").alias("posts"),
    )
    return daily.groupBy("tag").agg(
        F.min("opening")["created_at"].alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.min("opening")["screen_name"].alias("first_account"),
        F.count("*").cast("int").alias("active_days"),
        most_frequent("day", "posts").alias("peak_day"),
        F.max("posts").alias("peak_posts"),
    )


def compute_adoption_curve(posts: DataFrame) -> DataFrame:
    """Count new, returning and cumulative distinct accounts per tag and day."""
    uses = explode_distinct_tags(
        filter_attributed_posts(posts), "screen_name", post_day()
    )
    active_days = uses.groupBy("tag", "screen_name").agg(
        F.collect_set("day").alias("days")
    )
    is_first_day = F.col("visit") == 0
    daily = (
        active_days.select(
            "tag", F.posexplode(F.sort_array("days")).alias("visit", "day")
        )
        .groupBy("tag", "day")
        .agg(
            F.count_if(is_first_day).alias("new_users"),
            F.count_if(~is_first_day).alias("returning_users"),
        )
    )
    return daily.withColumn(
        "total_users", F.sum("new_users").over(Window.partitionBy("tag").orderBy("day"))
    )


def rank_daily_top_tags(posts: DataFrame, limit: int = 20) -> DataFrame:
    """Rank each day's top tags by distinct accounts and add their previous-day rank, which may exceed ``limit``.

    The previous rank is computed by counting the tags ranked at or above the tag, to avoid a full sort per day.
    """
    daily = materialize(count_daily_tag_users(posts))
    previous_day = daily.select(
        F.date_add("day", 1).alias("day"), "tag", F.col("user_count").alias("eve_count")
    )
    ranked = rank_top_n_per_group(daily, ["day"], [F.desc("user_count"), "tag"], limit)
    leaderboard = materialize(ranked.join(previous_day, ["day", "tag"], "left"))

    candidates = previous_day.select(
        "day", F.col("tag").alias("rival"), F.col("eve_count").alias("rival_count")
    )
    count_diff = F.col("rival_count") - F.col("eve_count")
    previous_ranks = (
        Lookup.measure(leaderboard, "day")
        .attach(candidates, "tag", "eve_count")
        .filter(
            (count_diff > 0) | ((count_diff == 0) & (F.col("rival") <= F.col("tag")))
        )
        .groupBy("day", "tag")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return leaderboard.join(previous_ranks, ["day", "tag"], "left").select(
        "day", "rank", "tag", "user_count", "previous_rank"
    )


def detect_bursts(
    posts: DataFrame, min_users: int = 5, factor: int = 3, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Find days when a tag's account count is at least ``factor`` times its mean over the preceding ``days``."""
    first_day = filter_attributed_posts(posts).agg(F.min(post_day())).scalar()
    lookback_window = (
        Window.partitionBy("tag").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    )
    user_count = F.col("user_count")
    lookback_total = F.col("earlier_users")
    return (
        count_daily_tag_users(posts)
        .withColumn(
            "earlier_users",
            F.coalesce(F.sum(user_count).over(lookback_window), F.lit(0)),
        )
        .filter(F.col("day") >= F.date_add(first_day, days))
        .filter(
            (user_count >= min_users) & (user_count * days >= lookback_total * factor)
        )
        .select("tag", "day", "user_count", (lookback_total / days).alias("baseline"))
        .withColumn("burst_score", (user_count + 1) / (F.col("baseline") + 1))
    )


def _center_series(series: Column, mean: Column) -> Column:
    """Subtract the mean from each element. Return null for a constant series, whose correlation is undefined."""
    return F.when(
        F.array_min(series) < F.array_max(series),
        F.transform(series, lambda value: value - mean),
    )


def compute_trend_correlations(
    posts: DataFrame,
    min_count: int = defaults.POPULAR_MIN_COUNT,
    limit: int = defaults.TOP_TAGS,
) -> DataFrame:
    """Compute the pairwise Pearson correlation of daily account counts for the ``limit`` most used tags."""
    tag_lookup = build_tag_lookup(
        top_tags(filter_popular_tags(count_tags(posts), min_count), limit)
    )
    daily = count_daily_users(
        tag_lookup.keep(
            explode_tag_uses(
                filter_attributed_posts(posts), "created_at", "screen_name"
            )
        ),
        "tag",
    )
    counts_by_day = daily.groupBy("tag").agg(
        F.map_from_entries(F.collect_list(F.struct("day", "user_count"))).alias(
            "by_day"
        )
    )
    all_days = (
        posts.select(post_day())
        .distinct()
        .agg(F.sort_array(F.collect_list("day")))
        .scalar()
    )
    user_counts = F.transform(
        "calendar", lambda day: F.coalesce(F.try_element_at("by_day", day), F.lit(0))
    )
    series = materialize(
        tag_lookup.table.join(counts_by_day, "tag", "left")
        .withColumn("calendar", all_days)
        .select("tag", user_counts.alias("users"))
        .withColumn("mean", F.try_divide(total("users"), F.array_size("users")))
        .select(
            "tag",
            "users",
            _center_series(F.col("users"), F.col("mean")).alias("centered"),
        )
        .withColumn("spread", dot("centered", "centered"))
    )
    correlation = dot("a.centered", "b.centered") / F.sqrt(
        F.col("a.spread") * F.col("b.spread")
    )
    both_active = F.zip_with(
        "a.users", "b.users", lambda x, y: ((x > 0) & (y > 0)).cast("int")
    )
    return build_pairwise_comparisons(series, limit, "tag").select(
        F.col("a.tag").alias("tag_a"),
        F.col("b.tag").alias("tag_b"),
        F.round(correlation, 9).alias("correlation"),
        total(both_active).cast("int").alias("shared_days"),
    )
