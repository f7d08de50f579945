"""Top-N rankings over streaming aggregations in Spark's state store. Late messages are never dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide import defaults
from tagtide.jobs.incremental import IncrementalJob
from tagtide.operators.accounts import rank_most_active
from tagtide.operators.growth import (
    summarize_accounts,
    rank_top_gainers,
    filter_verified_gains,
    with_activity_flag,
)
from tagtide.operators.hashtags import explode_distinct_tags
from tagtide.operators.ranking import rank_top_n_per_group
from tagtide.sources.scratch import materialize_with
from tagtide.sources.store import VersionedStore, StoreTransaction
from tagtide.streaming.feed import start_incremental_query

# Retain this multiple of the follower report's size as candidates, to replace accounts that drop out.
_CANDIDATE_MULTIPLIER = 4
_CUTOFF_KEY = "last contender"

_WINDOW_COLUMNS = ("window_start", "window_end")
_GROWTH_SCHEMA = "rank int, screen_name string, followers_gained bigint, is_active int"
_TRENDING_SCHEMA = "window_start timestamp, window_end timestamp, rank int, tag string, post_count bigint"


def _latest(summaries: DataFrame) -> DataFrame:
    latest_summary = F.max(F.struct(*summaries.drop("screen_name").columns)).alias(
        "newest"
    )
    return (
        summaries.groupBy("screen_name")
        .agg(latest_summary)
        .select("screen_name", "newest.*")
    )


def _ranks_at_or_above(cutoff_gain: int | None, cutoff_name: str) -> Column:
    gain_col = F.col("followers_gained")
    is_greater = gain_col.isNotNull() if cutoff_gain is None else gain_col > cutoff_gain
    return is_greater | (
        gain_col.eqNullSafe(cutoff_gain) & (F.col("screen_name") <= cutoff_name)
    )


class _GrowthRanking(IncrementalJob):
    """Incrementally maintains the follower report from updated account summaries.

    Post counts only increase, so the most active accounts are among the previous top N and the updated accounts.
    Follower gains can decrease, so a larger candidate set is stored along with a cutoff that all other accounts
    rank below. All accounts are re-ranked only when too few candidates remain at or above the cutoff.
    """

    def __init__(
        self, spark: SparkSession, root: str, gainers: int, active: int
    ) -> None:
        super().__init__(spark, root, gainers=gainers, active=active)
        self._gainers = gainers
        self._active = active

    def fold(self, txn: StoreTransaction, summaries: DataFrame) -> None:
        updated_df = txn.accumulate("accounts", summaries, _latest)
        post_counts_df = updated_df.select("screen_name", "post_count")
        most_active_df = rank_most_active(
            _latest(
                post_counts_df.unionByName(txn.read("busiest", post_counts_df.schema))
            ),
            self._active,
        )
        most_active_df = txn.replace(
            "busiest", most_active_df.select(post_counts_df.columns)
        )

        gains_df = filter_verified_gains(updated_df).select(
            "screen_name", "post_count", "followers_gained"
        )
        prior_candidates_df = (
            txn.read("contenders", gains_df.schema)
            .withColumn("post_count", F.lit(0))
            .select(gains_df.columns)
        )
        candidates_df = self._contenders(
            txn,
            _latest(gains_df.union(prior_candidates_df)),
            txn.facts.get(_CUTOFF_KEY),
        )
        txn.replace(
            "ranking",
            with_activity_flag(
                candidates_df.filter(F.col("rank") <= self._gainers), most_active_df
            ),
        )

    def _contenders(
        self, txn: StoreTransaction, gains_df: DataFrame, cutoff: list | None
    ) -> DataFrame:
        ranked_df = rank_top_gainers(
            gains_df.filter(_ranks_at_or_above(*cutoff)) if cutoff else gains_df,
            _CANDIDATE_MULTIPLIER * self._gainers,
        )
        last_candidate = F.max_by(F.struct("followers_gained", "screen_name"), "rank")
        ranked_df, candidate_count, last_candidate = materialize_with(
            ranked_df, F.count("*"), last_candidate
        )
        if cutoff and candidate_count < self._gainers:
            return self._contenders(
                txn, filter_verified_gains(_latest(txn.read("accounts"))), None
            )
        txn.facts[_CUTOFF_KEY] = (
            list(last_candidate)
            if candidate_count == _CANDIDATE_MULTIPLIER * self._gainers
            else cutoff
        )
        return txn.replace("contenders", ranked_df)


class _TrendingTags(IncrementalJob):
    """Maintains each window's top tags. Counts only increase, so ranking the previous top N and updated rows suffices."""

    def __init__(
        self, spark: SparkSession, root: str, limit: int, **window_options: str
    ) -> None:
        super().__init__(spark, root, limit=limit, **window_options)
        self._limit = limit

    def fold(self, txn: StoreTransaction, updated_counts_df: DataFrame) -> None:
        candidates_df = (
            updated_counts_df.unionByName(
                txn.read("top_tags", _TRENDING_SCHEMA).drop("rank")
            )
            .groupBy(*_WINDOW_COLUMNS, "tag")
            .agg(F.max("post_count").alias("post_count"))
        )
        txn.replace(
            "top_tags",
            rank_top_n_per_group(
                candidates_df,
                _WINDOW_COLUMNS,
                [F.desc("post_count"), "tag"],
                self._limit,
            ),
        )


def start_follower_growth(
    feed: DataFrame,
    output_dir: str,
    interval: str | None = None,
    *,
    gainers: int = defaults.TOP_GAINERS,
    active: int = defaults.TOP_ACTIVE,
) -> StreamingQuery:
    """Start a query that maintains the follower report. Its cost scales with the number of accounts per batch."""
    return start_incremental_query(
        summarize_accounts(feed),
        _GrowthRanking(feed.sparkSession, output_dir, gainers, active),
        interval,
    )


def read_follower_growth(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest committed follower report."""
    return VersionedStore(spark, output_dir).read("ranking", _GROWTH_SCHEMA)


def start_trending_tags(
    feed: DataFrame,
    output_dir: str,
    interval: str | None = None,
    *,
    length: str = "24 hours",
    slide: str = "6 hours",
    limit: int = 10,
) -> StreamingQuery:
    """Start a query that maintains the top tags per sliding window."""
    window_counts_df = (
        explode_distinct_tags(feed, "created_at")
        .groupBy(F.window("created_at", length, slide), "tag")
        .count()
        .select("window.start", "window.end", "tag", "count")
        .toDF(*_WINDOW_COLUMNS, "tag", "post_count")
    )
    return start_incremental_query(
        window_counts_df,
        _TrendingTags(feed.sparkSession, output_dir, limit, length=length, slide=slide),
        interval,
    )


def read_trending_tags(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest committed top tags for every window."""
    return VersionedStore(spark, output_dir).read("top_tags", _TRENDING_SCHEMA)
