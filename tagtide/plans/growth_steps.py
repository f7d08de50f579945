"""Intermediate results of the follower growth report, for debugging why an account is included or excluded."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.posts import observation
from tagtide.operators import accounts, growth
from tagtide.plans.sql_views import POST_FIELDS, GROWTH_RANKING_SELECT, POSTS_CTES
from tagtide.sources.scratch import materialize
from tagtide.sources.tables import load_posts


def _load_verified_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.summarize_accounts(verified_posts(spark, data_dir))


def posts_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per account, regardless of verification status."""
    return accounts.count_posts(load_posts(spark, data_dir))


POSTS_PER_ACCOUNT_SQL = f"{POSTS_CTES} SELECT screen_name, post_count FROM activity"


def verified_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verified posts used to compute follower gains."""
    return growth.verified_posts(load_posts(spark, data_dir))


VERIFIED_POSTS_SQL = f"{POSTS_CTES} SELECT post_id, {POST_FIELDS} FROM p WHERE verified"


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each verified post's observation struct into columns, listed in sort-key order."""
    observations_df = verified_posts(spark, data_dir).select(
        "screen_name", observation().alias("observation")
    )
    return observations_df.select("screen_name", "observation.*")


OBSERVATIONS_SQL = f"{POSTS_CTES} SELECT screen_name, created_at, followers_count FROM p WHERE verified"


def first_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's earliest observation, breaking timestamp ties by the lowest follower count."""
    return _load_verified_summaries(spark, data_dir).select("screen_name", "first.*")


FIRST_OBSERVATIONS_SQL = f"""{OBSERVATIONS_SQL}
QUALIFY row_number() OVER (PARTITION BY screen_name ORDER BY created_at NULLS FIRST, followers_count NULLS FIRST) = 1"""


def last_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest observation, breaking timestamp ties by the highest follower count."""
    return _load_verified_summaries(spark, data_dir).select("screen_name", "last.*")


LAST_OBSERVATIONS_SQL = f"""{OBSERVATIONS_SQL}
QUALIFY row_number() OVER (PARTITION BY screen_name ORDER BY created_at DESC, followers_count DESC) = 1"""


def start_and_end_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last follower counts of each verified account with a non-null screen name."""
    gains_df = growth.filter_verified_gains(_load_verified_summaries(spark, data_dir))
    return gains_df.select("screen_name", "start_count", "end_count")


START_AND_END_COUNTS_SQL = (
    f"{POSTS_CTES} SELECT screen_name, start_count, end_count FROM gain"
)


def gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follower gain (last count minus first) of each verified account with a non-null screen name."""
    return growth.filter_verified_gains(
        _load_verified_summaries(spark, data_dir)
    ).select("screen_name", "followers_gained")


GAINS_SQL = f"{POSTS_CTES} SELECT screen_name, followers_gained FROM gain"


def top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 1,000 accounts by follower gain."""
    return growth.rank_top_gainers(gains(spark, data_dir))


TOP_GAINERS_SQL = f"""{POSTS_CTES}
SELECT gain_rank AS rank, screen_name, followers_gained FROM gain WHERE gain_rank <= 1000"""


def gainers_with_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top gainers with their post counts, which are null outside the 1,000 most active accounts."""
    return growth.join_gainers_with_activity(
        materialize(growth.summarize_accounts(load_posts(spark, data_dir)))
    )


GAINERS_WITH_ACTIVITY_SQL = f"""{POSTS_CTES}
SELECT screen_name, gain_rank AS rank, followers_gained, if(activity_rank <= 1000, post_count, NULL) AS post_count
FROM gain JOIN activity USING (screen_name) WHERE gain_rank <= 1000"""


def flagged_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the final report from the archive: the top gainers with their activity flag."""
    return growth.follower_growth(load_posts(spark, data_dir))


FLAGGED_GAINERS_SQL = POSTS_CTES + GROWTH_RANKING_SELECT
