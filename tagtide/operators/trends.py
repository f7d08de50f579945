"""Tag trends: daily counts of distinct accounts in one country whose posts contain a search text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.functions.dates import DAYS_PER_WEEK, day_range, local_day, local_midnight
from tagtide.functions.posts import (
    is_from_country,
    text_contains,
    post_day,
    all_not_null,
)
from tagtide.operators.running import with_running_aggregates
from tagtide.sources.scratch import materialize


def matching_posts(
    posts: DataFrame,
    search_text: str = defaults.TRACKED_TEXT,
    country: str = defaults.TRACKED_COUNTRY,
) -> DataFrame:
    """Keep posts from ``country`` that contain ``search_text``.

    This is a case-sensitive substring match: ``#Vote`` matches ``#Vote2024`` but not ``#vote``.
    """
    return posts.filter(is_from_country(country) & text_contains(search_text))


def count_daily_users(
    posts: DataFrame, *keys: str, day: Column | None = None
) -> DataFrame:
    """Return the exact distinct account count per ``keys`` and ``day``, which defaults to the post's UTC date."""
    day = post_day() if day is None else day.alias("day")
    return posts.groupBy(*keys, day).agg(
        F.count_distinct("screen_name").alias("user_count")
    )


def with_rolling_average(
    daily: DataFrame, *keys: str, preceding: int = defaults.PRECEDING_ROWS
) -> DataFrame:
    """Add the mean ``user_count`` over the current row and up to ``preceding`` earlier rows, partitioned by ``keys``.

    The window frame is row-based, so it extends across missing days. A null day sorts first.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(-preceding, Window.currentRow)
    )
    return daily.withColumn("rolling_average", F.avg("user_count").over(window))


def compute_daily_trend(
    matches: DataFrame, preceding: int = defaults.PRECEDING_ROWS
) -> DataFrame:
    """Return ``day``, ``user_count`` and ``rolling_average`` for each UTC day with a matching post."""
    return with_rolling_average(count_daily_users(matches), preceding=preceding)


def compare_trends(previous_trend: DataFrame, current_trend: DataFrame) -> DataFrame:
    """Left join the previous trend to the current one by day, adding ``previous_count`` and ``previous_average``."""
    renamed = previous_trend.withColumnsRenamed(
        {"user_count": "previous_count", "rolling_average": "previous_average"}
    )
    return current_trend.join(
        renamed.withColumnRenamed("day", "old_day"),
        F.col("day").eqNullSafe(F.col("old_day")),
        "left",
    ).drop("old_day")


def compute_local_day_trend(
    matches: DataFrame, time_zone: str, preceding: int = defaults.PRECEDING_ROWS
) -> DataFrame:
    """Compute the trend by calendar day in ``time_zone``, including each day's start timestamp."""
    daily = count_daily_users(
        matches.filter(all_not_null("created_at")),
        day=local_day("created_at", time_zone),
    )
    with_day_start = daily.select(
        "day", local_midnight("day", time_zone).alias("starts_at"), "user_count"
    )
    return with_rolling_average(with_day_start, preceding=preceding)


def compute_calendar_trend(matches: DataFrame, days: int = DAYS_PER_WEEK) -> DataFrame:
    """Compute the trend over a sliding window of calendar days, filling missing days with zero.

    ``week_users`` is the number of distinct accounts in the window.
    """
    account_days = (
        matches.filter(all_not_null("created_at"))
        .select(post_day(), "screen_name")
        .distinct()
    )
    window_accounts = (
        account_days.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("day", "age").alias("day"), "screen_name")
        .agg(F.bool_or(F.col("age") == 0).alias("that_day"))
    )
    counts = materialize(
        window_accounts.groupBy("day").agg(
            F.bool_or("that_day").alias("has_match"),
            F.count(F.when(F.col("that_day"), F.col("screen_name"))).alias(
                "user_count"
            ),
            F.count("screen_name").alias("week_users"),
        )
    )
    date_spine = counts.filter("has_match").agg(
        day_range(F.min("day"), F.max("day")).alias("days")
    )
    zero_filled = (
        date_spine.select(F.explode("days").alias("day"))
        .join(counts, "day", "left")
        .fillna(0)
    )
    return with_rolling_average(zero_filled, preceding=days - 1).select(
        "day", "user_count", "rolling_average", "week_users"
    )


def compute_forward_filled_country_trend(
    posts: DataFrame,
    search_text: str = defaults.TRACKED_TEXT,
    country: str = defaults.TRACKED_COUNTRY,
    preceding: int = defaults.PRECEDING_ROWS,
) -> DataFrame:
    """Compute the trend after forward-filling missing locations with the account's last known country.

    ``located_users`` counts only accounts that match on a post's own location, without forward-filling.
    """
    post_country = F.when(F.col("place_type") == country, country).otherwise(
        F.col("country_code")
    )
    events = (
        posts.filter(
            all_not_null("created_at", "screen_name")
            & (post_country.isNotNull() | text_contains(search_text))
        )
        .groupBy("screen_name", "created_at")
        .agg(
            # Break ties within a timestamp by the lowest country code; null if none of its posts has a country.
            (
                F.bool_or(post_country == country) & F.bool_and(post_country >= country)
            ).alias("in_country"),
            F.bool_or(text_contains(search_text) & (post_country == country)).alias(
                "located_match"
            ),
            F.bool_or(text_contains(search_text) & post_country.isNull()).alias(
                "unplaced_match"
            ),
        )
    )
    known_location = F.when(
        all_not_null("in_country"), F.struct("created_at", "in_country")
    )
    filled = with_running_aggregates(
        events,
        "screen_name",
        F.unix_micros("created_at"),
        {"last": (F.max, known_location)},
    )
    daily = (
        filled.filter(
            F.col("located_match")
            | (F.col("unplaced_match") & F.col("last.in_country"))
        )
        .groupBy(post_day(), "screen_name")
        .agg(F.bool_or("located_match").alias("located"))
        .groupBy("day")
        .agg(
            F.count("*").alias("user_count"),
            F.count_if("located").alias("located_users"),
        )
    )
    return with_rolling_average(daily, preceding=preceding)


def compute_daily_volume(
    posts: DataFrame,
    search_text: str = defaults.TRACKED_TEXT,
    country: str = defaults.TRACKED_COUNTRY,
) -> DataFrame:
    """Count daily accounts overall, in ``country``, and in ``country`` with a post containing ``search_text``.

    The totals help distinguish a real trend from a change in collection volume.
    """
    per_account = posts.groupBy(post_day(), "screen_name").agg(
        F.count("*").alias("posts"),
        F.bool_or(is_from_country(country)).alias("in_country"),
        F.bool_or(is_from_country(country) & text_contains(search_text)).alias(
            "on_tag"
        ),
    )
    has_account = all_not_null("screen_name")
    daily = per_account.groupBy("day").agg(
        F.sum("posts").alias("post_count"),
        F.count_if(has_account).alias("user_count"),
        F.count_if(has_account & F.col("in_country")).alias("country_users"),
        F.count_if(has_account & F.col("on_tag")).alias("tag_users"),
    )
    return daily.withColumn("tag_share", F.try_divide("tag_users", "country_users"))
