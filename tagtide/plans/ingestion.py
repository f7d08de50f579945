"""Plans for reading, validating and ingesting the raw corpus, and incrementally refreshing stored results."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.jobs.archive import Archive
from tagtide.jobs.exports import export_matching_posts, validate_lines
from tagtide.jobs.refresh import (
    IncrementalAccountGains,
    IncrementalTagReport,
    IncrementalTagTrend,
)
from tagtide.jobs.repair import repair_corpus
from tagtide.operators import coverage
from tagtide.operators.line_quality import build_field_inventory
from tagtide.plans.sql_views import (
    POST_FIELDS,
    FEED_CTES,
    LINES_CTES,
    POSTS_CTES,
    POSTS_AND_FEED_CTES,
    REPAIRED_LINES_CTES,
    SHARDS_CTES,
)
from tagtide.sources.json_lines import read_posts, read_shards
from tagtide.sources.replay import unpack_shards
from tagtide.sources.scratch import create_scratch_folder
from tagtide.sources.tables import load_feed, load_lines, load_posts
from tagtide.streaming import ingest


def scan_json_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus directory as typed posts, dropping malformed lines."""
    return read_posts(spark, unpack_shards(load_lines(spark, data_dir)))


SCAN_JSON_DIR_SQL = f"{LINES_CTES} SELECT {POST_FIELDS} FROM p"


def scan_json_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 31 numbered shards into one typed DataFrame, with a row of nulls for each malformed line."""
    corpus_dir = unpack_shards(load_lines(spark, data_dir))
    return read_shards(spark, posixpath.join(corpus_dir, defaults.SHARD_PREFIX))


SCAN_JSON_SHARDS_SQL = f"{SHARDS_CTES} SELECT shard, {POST_FIELDS} FROM p"


def json_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the corpus's JSON keys by type and shard coverage."""
    return build_field_inventory(load_lines(spark, data_dir))


JSON_FIELD_INVENTORY_SQL = f"""{LINES_CTES},
entry AS (
    SELECT object_no, shard, e.key AS field, arg_max(e.type, e.id) AS kind FROM object, json_each(o) e GROUP BY ALL)
SELECT field,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_type,
    count(*) AS post_count, count(DISTINCT shard)::INT AS shard_count, min(shard) AS first_shard
FROM entry GROUP BY ALL"""


def validate_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid lines and fields per shard, and quarantine the bad lines."""
    return validate_lines(load_lines(spark, data_dir), create_scratch_folder(spark))


VALIDATE_SHARDS_SQL = f"""{LINES_CTES}
SELECT l.shard, count(DISTINCT line_id) AS line_count, count(*) FILTER (blank) AS blank_lines,
    count(*) FILTER (objects IS NULL AND NOT blank) AS malformed_lines, count(row_no) AS post_count,
    count(row_no) - count(text) AS no_text, count(row_no) - count(screen_name) AS no_name,
    count(row_no) - count(raw_time) AS no_time, count(raw_time) - count(created_at) AS bad_time,
    count(raw_count) - count(followers_count) AS bad_followers
FROM line_objects l LEFT JOIN p USING (line_id) GROUP BY l.shard"""


def repair_raw_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the corpus with normalized keys and timestamps, and return its posts."""
    return repair_corpus(
        spark, unpack_shards(load_lines(spark, data_dir)), create_scratch_folder(spark)
    )


REPAIR_RAW_CORPUS_SQL = f"{REPAIRED_LINES_CTES} SELECT shard, {POST_FIELDS} FROM p"


def ingest_posts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the corpus twice and return daily statistics; ingestion is idempotent, so the rerun adds no rows."""
    corpus_dir = unpack_shards(load_lines(spark, data_dir))
    table_dir = create_scratch_folder(spark)
    for _ in range(2):
        ingest.start_ingest(spark, corpus_dir, table_dir).awaitTermination()
    return coverage.describe_days(ingest.read_ingested(spark, table_dir))


INGEST_POSTS_BY_DAY_SQL = f"""{LINES_CTES}
SELECT day, count(*) AS post_count, count(DISTINCT screen_name) AS account_count,
    count(*) FILTER (verified) AS verified_posts, sum(coalesce(length(text), 0))::BIGINT AS text_chars,
    min(created_at) AS first_at, max(created_at) AS last_at
FROM p GROUP BY day"""


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least one hour between archived posts, which would appear as dips in a trend."""
    return coverage.find_collection_gaps(load_posts(spark, data_dir))


COLLECTION_GAPS_SQL = f"""{POSTS_CTES}
SELECT *, (epoch_us(resumed_at) - epoch_us(silent_since)) / 3600000000 AS hours
FROM (SELECT lag(created_at) OVER (ORDER BY created_at) AS silent_since, created_at AS resumed_at FROM p)
WHERE hours >= 1"""


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed messages that would be late under each of several allowed-lateness thresholds."""
    return coverage.summarize_lateness(load_feed(spark, data_dir))


FEED_LATENESS_SQL = f"""{FEED_CTES},
timed AS (
    SELECT *, max(created_at) OVER (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM p)
SELECT lateness_hours, count(row_no) AS late_posts, count(row_no) / (SELECT nullif(count(*), 0) FROM p) AS late_share
FROM unnest([0, 1, 6, 24, 72, 168, 720]) allowances(lateness_hours)
LEFT JOIN timed ON created_at IS NULL OR date_trunc('hour', created_at) + to_hours(1 + lateness_hours) <= newest
GROUP BY lateness_hours"""


def extract_matching_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the posts that match the tag trend filter as a separate corpus."""
    return export_matching_posts(
        load_posts(spark, data_dir), create_scratch_folder(spark)
    )


EXTRACT_MATCHING_POSTS_SQL = f"{POSTS_CTES} SELECT post_id, {POST_FIELDS} FROM hit"


def merge_post_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each feed post into the archive and return the merged table."""
    archive = Archive(spark, create_scratch_folder(spark))
    archive.load(load_posts(spark, data_dir))
    archive.merge(load_feed(spark, data_dir))
    return archive.read()


MERGE_POST_FEED_SQL = f"""
SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM (
    SELECT post_id, {POST_FIELDS}, 'kept' AS origin FROM posts ANTI JOIN post_feed USING (post_id)
    UNION ALL
    SELECT post_id, {POST_FIELDS}, if(post_id IN (SELECT post_id FROM posts), 'updated', 'inserted') FROM post_feed
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY delivery DESC, arrival_no DESC) = 1)"""


def _run_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    job_cls: type[IncrementalTagReport | IncrementalAccountGains | IncrementalTagTrend],
) -> DataFrame:
    """Bootstrap the job from the archive, apply the first delivery, and catch up in a second run.

    The second run resumes from the state directory alone. It receives the full feed and skips deliveries
    that were already applied.
    """
    state_dir = create_scratch_folder(spark)
    feed = load_feed(spark, data_dir)
    first_run = job_cls(spark, state_dir)
    first_run.load_archive(load_posts(spark, data_dir))
    first_run.apply_deliveries(
        feed.filter(F.col("delivery") == feed.agg(F.min("delivery")).first()[0])
    )
    second_run = job_cls(spark, state_dir)
    second_run.apply_deliveries(feed)
    return second_run.changes_since(second_run.archive_version())


def refresh_hashtag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the archive's hashtag report from the feed and return it with change columns."""
    return _run_incremental_refresh(spark, data_dir, IncrementalTagReport)


REFRESH_HASHTAG_REPORT_SQL = f"""
SELECT tag, new.tag_count, array_to_string(new.related, ' ') AS related, old.tag_count AS previous_count,
    (len(new.related) - coalesce(len(list_intersect(old.related, new.related)), 0))::INT AS added_related
FROM ({POSTS_AND_FEED_CTES} FROM report) new LEFT JOIN ({POSTS_CTES} FROM report) old USING (tag)"""


def refresh_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh each account's post count and follower gain from the feed."""
    return _run_incremental_refresh(spark, data_dir, IncrementalAccountGains)


REFRESH_FOLLOWER_GROWTH_SQL = f"""
SELECT screen_name, post_count, new.start_count, new.end_count, new.followers_gained,
    old.followers_gained AS previous_gain
FROM ({POSTS_AND_FEED_CTES} FROM activity LEFT JOIN gain USING (screen_name)) new
LEFT JOIN ({POSTS_CTES} FROM gain) old USING (screen_name)
WHERE screen_name IS NOT NULL"""


def refresh_tag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the archive's tag trend from the feed, restating days with late-arriving posts."""
    return _run_incremental_refresh(spark, data_dir, IncrementalTagTrend)


REFRESH_TAG_TREND_SQL = f"""
SELECT new.*, old.user_count AS previous_count, old.rolling_average AS previous_average
FROM ({POSTS_AND_FEED_CTES} FROM trend) new
LEFT JOIN ({POSTS_CTES} FROM trend) old ON new.day IS NOT DISTINCT FROM old.day"""
