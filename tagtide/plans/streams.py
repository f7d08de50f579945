"""Plans that replay the dataset through the streaming jobs and return their final stored output.

Input is replayed in two rounds. Each streaming query processes the first round and stops, then restarts
from its checkpoint to process the second.
"""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagtide.jobs.incremental import IncrementalJob
from tagtide.jobs.refresh import IncrementalTagReport, IncrementalTagTrend
from tagtide.operators.related import rank_report_tags
from tagtide.plans.sql_views import (
    POST_FIELDS,
    GROWTH_RANKING_SELECT,
    FEED_CTES,
    LINES_CTES,
    TERM_MATCH_PREDICATE,
    REPORT_TOP_TAGS_SELECT,
)
from tagtide.sources.replay import replay_deliveries, replay_shards
from tagtide.sources.scratch import create_scratch_folder
from tagtide.sources.tables import load_feed, load_lines, load_terms
from tagtide.streaming import ingest, monitors, rankings, routing
from tagtide.streaming.feed import start_incremental_query, read_feed

NUM_REPLAY_ROUNDS = 2

_Job = TypeVar("_Job", bound=IncrementalJob)


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> str:
    """Run a streaming query over the feed's deliveries and return its output directory."""
    output_dir = create_scratch_folder(spark)
    for landing_dir in replay_deliveries(load_feed(spark, data_dir), NUM_REPLAY_ROUNDS):
        start_query(read_feed(spark, landing_dir), output_dir).awaitTermination()
    return output_dir


def _replay_job(spark: SparkSession, data_dir: str, job_cls: type[_Job]) -> _Job:
    return job_cls(
        spark,
        _replay_feed(
            spark,
            data_dir,
            lambda feed, state_dir: start_incremental_query(
                feed, job_cls(spark, state_dir)
            ),
        ),
    )


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw shards as they arrive and return the typed posts table."""
    table_dir = create_scratch_folder(spark)
    for landing_dir in replay_shards(load_lines(spark, data_dir), NUM_REPLAY_ROUNDS):
        ingest.start_ingest(spark, landing_dir, table_dir).awaitTermination()
    return ingest.read_ingested(spark, table_dir)


STREAM_INGEST_LINES_SQL = f"{LINES_CTES} SELECT day, {POST_FIELDS} FROM p"


def stream_hashtag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashtag report, updated incrementally from the feed."""
    return rank_report_tags(_replay_job(spark, data_dir, IncrementalTagReport).report())


STREAM_HASHTAG_REPORT_SQL = FEED_CTES + REPORT_TOP_TAGS_SELECT


def stream_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follower growth report, updated incrementally from out-of-order feed messages."""
    return rankings.read_follower_growth(
        spark, _replay_feed(spark, data_dir, rankings.start_follower_growth)
    )


STREAM_FOLLOWER_GROWTH_SQL = FEED_CTES + GROWTH_RANKING_SELECT


def stream_tag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's tag trend, counting every late-arriving message on its event date."""
    return _replay_job(spark, data_dir, IncrementalTagTrend).trend()


STREAM_TAG_TREND_SQL = f"{FEED_CTES} SELECT * FROM trend"


def stream_trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags per 24-hour sliding window, with a six-hour slide interval."""
    return rankings.read_trending_tags(
        spark, _replay_feed(spark, data_dir, rankings.start_trending_tags)
    )


STREAM_TRENDING_TAGS_SQL = f"""{FEED_CTES}
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end,
    row_number() OVER (PARTITION BY window_start ORDER BY post_count DESC, tag)::INT AS rank, tag, post_count
FROM (
    SELECT time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(back) AS window_start, tag, count(*) AS post_count
    FROM post_tag, range(0, 24, 6) offsets(back) WHERE created_at IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10"""


def stream_newly_popular_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per hashtag, for the delivery in which it reached the popularity threshold."""
    return _replay_job(spark, data_dir, monitors.PopularityAlerts).alerts()


STREAM_NEWLY_POPULAR_TAGS_SQL = f"""{FEED_CTES}
SELECT tag, delivery, tag_count, tag_count - added AS previous_count FROM (
    SELECT tag, delivery, count(*) AS added,
        sum(count(*)) OVER (PARTITION BY tag ORDER BY delivery)::BIGINT AS tag_count
    FROM tag_use GROUP BY tag, delivery)
WHERE tag_count >= 1000 AND previous_count < 1000"""


def stream_drop_resent_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by post ID, keeping the first delivered version of each post."""
    return _replay_job(spark, data_dir, monitors.PostDeduplicator).posts()


STREAM_DROP_RESENT_POSTS_SQL = f"""{FEED_CTES}
SELECT post_id, arrival_no, delivery, {POST_FIELDS} FROM p
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY delivery, arrival_no) = 1"""


def stream_late_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late messages per hour, finalizing on-time counts after six hours of allowed lateness."""
    return _replay_job(spark, data_dir, monitors.HourlyCounts).hours()


STREAM_LATE_POSTS_SQL = f"""{FEED_CTES},
timed AS (
    SELECT date_trunc('hour', created_at) AS hour_start,
        max(created_at) OVER (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM p)
SELECT hour_start, count(*) FILTER (NOT late) AS on_time_posts, count(*) FILTER (late) AS late_posts FROM (
    SELECT *, coalesce(hour_start + INTERVAL 1 HOUR <= newest - INTERVAL 6 HOUR, hour_start IS NULL) AS late
    FROM timed)
GROUP BY hour_start"""


def stream_posting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's activity, merging late-arriving messages into their sessions."""
    return _replay_job(spark, data_dir, monitors.PostingSessions).sessions()


STREAM_POSTING_SESSIONS_SQL = f"""{FEED_CTES},
paused AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY screen_name ORDER BY created_at)
        + INTERVAL 30 MINUTE AS after_pause
    FROM p WHERE screen_name IS NOT NULL AND created_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY screen_name ORDER BY created_at) AS session_no
    FROM paused)
SELECT screen_name, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS message_count,
    count(DISTINCT post_id) AS post_count
FROM numbered GROUP BY screen_name, session_no"""


def stream_watchlist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each feed message to every watchlist term that it matches."""
    terms = load_terms(spark, data_dir)
    output_dir = _replay_feed(
        spark,
        data_dir,
        lambda feed, sink_dir: routing.start_watchlist_matches(feed, terms, sink_dir),
    )
    return routing.read_watchlist_matches(spark, output_dir)


STREAM_WATCHLIST_MATCHES_SQL = f"""{FEED_CTES}
SELECT term_id, arrival_no, post_id, created_at, screen_name FROM p JOIN watch_terms ON {TERM_MATCH_PREDICATE}"""
