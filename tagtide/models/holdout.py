"""Train/test splits of the posts, by account or by date."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.dates import DAYS_PER_WEEK, utc_day

HOLDOUT_MODULUS = 5


def held_out() -> Column:
    """Flag about 20% of accounts as the test set: those whose screen name's code points sum to a multiple of five.

    Splitting by account prevents authors from leaking between the training and test sets.
    """
    characters = F.split("screen_name", "")
    code_point_sum = F.aggregate(
        characters, F.lit(0).cast("long"), lambda acc, char: acc + F.ascii(char)
    )
    return code_point_sum % HOLDOUT_MODULUS == 0


def first_test_day(posts: DataFrame, days: int = DAYS_PER_WEEK) -> date:
    """Return the first of the posts' last ``days`` UTC days, or an arbitrary date if no post has a timestamp."""
    last_day = posts.agg(utc_day(F.max("created_at"))).first()[0] or date(1970, 1, 1)
    return last_day - timedelta(days=days - 1)
