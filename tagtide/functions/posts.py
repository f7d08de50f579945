"""Expressions over the standard columns of a post."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtide.functions.dates import utc_day, utc_week


def all_not_null(*columns: str) -> Column:
    """Return true where all of the columns are non-null."""
    condition = F.lit(True)
    for column in columns:
        condition &= F.col(column).isNotNull()
    return condition


def post_day() -> Column:
    """Return the post's UTC date, aliased as ``day``."""
    return utc_day("created_at").alias("day")


def post_week() -> Column:
    """Return the Monday of the post's UTC week, aliased as ``week``."""
    return utc_week("created_at").alias("week")


def text_contains(substring: Column | str) -> Column:
    """Return true where ``text`` contains the literal, case-sensitive substring."""
    return F.col("text").contains(substring)


def is_from_country(country_code: Column | str) -> Column:
    """Return true where the post is located in the country. Collectors may put the code in either place field."""
    return (F.col("country_code") == country_code) | (
        F.col("place_type") == country_code
    )


def has_country_code() -> Column:
    """Return true where ``country_code`` is well-formed: exactly two letters from A to Z."""
    return F.col("country_code").rlike(r"^[A-Z]{2}\z")


def observation() -> Column:
    """Return a struct that sorts by the post's timestamp, then its follower count, with nulls first."""
    return F.struct("created_at", "followers_count")


def follower_change(later: Column | str, earlier: Column | str) -> Column:
    """Return the difference of two follower counts; null if either is null or bad data causes a 64-bit overflow."""
    return F.try_subtract(later, earlier)
