"""Forecast each hashtag's daily distinct users with exponential smoothing."""

from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.dates import DAYS_PER_WEEK, day_range
from tagtide.functions.posts import post_day
from tagtide.models.holdout import first_test_day
from tagtide.operators.hashtags import explode_tag_uses
from tagtide.operators.tag_series import filter_attributed_posts
from tagtide.sources.scratch import materialize

# Hyperparameter grid for the backtest. Ties go to the first combination.
HALF_LIVES_DAYS = (4, 1, 2, 8, 16)
SCALES = (1.0, 0.9, 0.8, 0.7, 1.1)


def _weighted_mean_level(
    start: date, half_life: int, observed_days: list[date]
) -> Column:
    """Return an aggregate for a tag's exponentially weighted mean users over the observed days before ``start``."""
    training_days = [day for day in observed_days if day < start]
    if not training_days:
        return F.lit(0.0)
    latest_day = max(training_days)
    total_weight = sum(
        0.5 ** ((latest_day - day).days / half_life) for day in training_days
    )
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(latest_day), "day") / half_life)
    return (
        F.sum(F.when(F.col("day") < start, weight * F.col("users")).otherwise(0.0))
        / total_weight
    )


def _levels_and_actuals(
    daily_users: DataFrame, start: date, days: int, observed_days: list[date]
) -> DataFrame:
    """Return the smoothed level for each half-life and the actual users, per tag and day of the forecast horizon."""
    levels = daily_users.groupBy("tag").agg(
        *(
            _weighted_mean_level(start, half_life, observed_days).alias(
                f"level_{half_life}"
            )
            for half_life in HALF_LIVES_DAYS
        )
    )
    horizon = day_range(F.lit(start), F.lit(start + timedelta(days=days - 1)))
    return (
        levels.withColumn("day", F.explode(horizon))
        .join(daily_users, ["tag", "day"], "left")
        .fillna(0, ["users"])
    )


def forecast_tag_users(
    posts: DataFrame, days: int = DAYS_PER_WEEK, min_accounts: int = 20
) -> DataFrame:
    """Forecast the last ``days`` from earlier data, for tags with at least ``min_accounts`` users before then.

    The half-life and scale are chosen to minimise absolute error in a backtest on the preceding period.
    Days on which no tag was observed are treated as missing data, not as zeros.
    """
    valid_posts = filter_attributed_posts(posts)
    start = first_test_day(valid_posts, days)
    uses = materialize(
        explode_tag_uses(valid_posts, post_day(), "screen_name").distinct()
    )
    eligible_tags = (
        uses.filter(F.col("day") < start)
        .groupBy("tag")
        .agg(F.count_distinct("screen_name").alias("accounts"))
        .filter(F.col("accounts") >= min_accounts)
    )
    counts = uses.groupBy("tag", "day").agg(F.count("*").alias("users"))
    daily_users = materialize(counts.join(eligible_tags, "tag").drop("accounts"))
    observed_days = [day for (day,) in uses.select("day").distinct().collect()]

    predictions = [
        F.col(f"level_{half_life}") * scale
        for half_life, scale in product(HALF_LIVES_DAYS, SCALES)
    ]
    backtest = _levels_and_actuals(
        daily_users, start - timedelta(days=days), days, observed_days
    )
    errors = backtest.agg(
        *(F.sum(F.abs(prediction - F.col("users"))) for prediction in predictions)
    ).first()
    best_index = min(range(len(predictions)), key=lambda i: errors[i] or 0.0)
    return _levels_and_actuals(daily_users, start, days, observed_days).select(
        "tag",
        "day",
        F.col("users").alias("actual_users"),
        predictions[best_index].alias("predicted_users"),
    )
