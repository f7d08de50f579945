"""Plans for the hashtag, follower growth and tag trend reports over the raw corpus, and their chart data."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.jobs import reports
from tagtide.jobs.charts import publish_charts
from tagtide.jobs.exports import export_tag_report, export_top_tags
from tagtide.operators import charts
from tagtide.operators.trends import compute_daily_trend, matching_posts
from tagtide.plans.sql_views import (
    GROWTH_RANKING_SELECT,
    LINES_CTES,
    POSTS_CTES,
    SHARDS_CTES,
    REPORT_TOP_TAGS_SELECT,
)
from tagtide.sources.json_lines import shard_paths
from tagtide.sources.replay import unpack_shards
from tagtide.sources.scratch import create_scratch_folder
from tagtide.sources.tables import load_lines, load_posts


def _unpack_corpus(spark: SparkSession, data_dir: str) -> str:
    return unpack_shards(load_lines(spark, data_dir))


def _shards(spark: SparkSession, data_dir: str) -> list[str]:
    return shard_paths(
        posixpath.join(_unpack_corpus(spark, data_dir), defaults.SHARD_PREFIX)
    )


def hashtag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most frequent hashtags, each with the popular tags that co-occur with it."""
    return reports.run_hashtag_report(
        spark, _unpack_corpus(spark, data_dir), create_scratch_folder(spark)
    )


HASHTAG_REPORT_SQL = LINES_CTES + REPORT_TOP_TAGS_SELECT


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 verified accounts by follower gain, flagging those among the 1,000 most active."""
    return reports.run_follower_growth(
        spark, _shards(spark, data_dir), create_scratch_folder(spark)
    )


FOLLOWER_GROWTH_SQL = SHARDS_CTES + GROWTH_RANKING_SELECT


def tag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling average of the daily count of distinct US accounts that mention the tracked tag."""
    return reports.run_tag_trend(
        spark, _shards(spark, data_dir), create_scratch_folder(spark)
    )


TAG_TREND_SQL = SHARDS_CTES + "SELECT day, rolling_average FROM trend"


def popular_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw corpus's popular hashtag counts, as persisted for downstream jobs."""
    return reports.run_popular_tags(
        spark, _unpack_corpus(spark, data_dir), create_scratch_folder(spark)
    )


POPULAR_TAG_COUNTS_SQL = LINES_CTES + "SELECT * FROM popular"


def related_tags_from_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full hashtag report in two runs, with the second resuming from the first run's stored counts."""
    corpus_dir = _unpack_corpus(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    reports.run_popular_tags(spark, corpus_dir, output_dir)
    report = reports.run_related_tags(spark, corpus_dir, output_dir, resume=True)
    return report.withColumn("degree", F.array_size("related"))


RELATED_TAGS_FROM_STORED_COUNTS_SQL = f"""{LINES_CTES}
SELECT tag, tag_count, related, len(related)::INT AS degree FROM report"""


def publish_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hashtag report in one run and the other two in a second run, then return all their records."""
    corpus_dir = _unpack_corpus(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    reports.publish_reports(spark, corpus_dir, output_dir, [reports.HASHTAG_REPORT])
    reports.publish_reports(
        spark, corpus_dir, output_dir, shard_count=defaults.SHARD_COUNT
    )
    return reports.read_published(spark, output_dir)


PUBLISH_ALL_REPORTS_SQL = f"""
SELECT 'hashtag_report' AS report, rank AS position, tag AS subject, tag_count::DOUBLE AS amount, related AS detail
FROM ({HASHTAG_REPORT_SQL})
UNION ALL
SELECT 'follower_growth', rank, screen_name, followers_gained, is_active::VARCHAR FROM ({FOLLOWER_GROWTH_SQL})
UNION ALL
SELECT 'tag_trend', row_number() OVER (ORDER BY day NULLS FIRST)::INT, day || 'T00:00:00.000Z', rolling_average, NULL
FROM ({TAG_TREND_SQL})"""


def publish_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the data points for all five charts, using only the published reports as input."""
    reports_dir = create_scratch_folder(spark)
    required_reports = [reports.HASHTAG_REPORT, reports.TAG_TREND]
    reports.publish_reports(
        spark,
        _unpack_corpus(spark, data_dir),
        reports_dir,
        required_reports,
        shard_count=defaults.SHARD_COUNT,
    )
    return publish_charts(spark, reports_dir, create_scratch_folder(spark))


PUBLISH_CHART_DATA_SQL = f"""
WITH head AS (SELECT *, len(string_split(related, ' ')) AS degree FROM ({HASHTAG_REPORT_SQL}))
SELECT 'cloud_500' AS chart, rank AS position, tag AS label, tag_count::DOUBLE AS value FROM head
UNION ALL SELECT 'cloud_50', rank, tag, tag_count FROM head WHERE rank <= 50
UNION ALL SELECT 'degree_by_popularity', rank, tag, degree FROM head WHERE rank <= 50
UNION ALL
SELECT 'degree_ranked', row_number() OVER (ORDER BY degree DESC, rank)::INT, tag, degree FROM head WHERE rank <= 50
UNION ALL
SELECT 'trend', row_number() OVER (ORDER BY day NULLS FIRST)::INT, strftime(day, '%m-%d'), rolling_average
FROM ({TAG_TREND_SQL})"""


def hashtag_report_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hashtag report, counting punctuated tags toward co-occurrence and excluding self-pairs."""
    posts = load_posts(spark, data_dir)
    report = export_tag_report(
        posts, create_scratch_folder(spark), clean_related=True, include_self=False
    )
    return report.withColumn("degree", F.array_size("related"))


HASHTAG_REPORT_CLEAN_SQL = f"""{POSTS_CTES},
held AS (SELECT row_no, tag, tag_count FROM post_tag JOIN popular USING (tag))
SELECT *, len(related)::INT AS degree FROM (
    SELECT a.tag, a.tag_count, coalesce(list(DISTINCT b.tag ORDER BY b.tag) FILTER (a.tag <> b.tag), []) AS related
    FROM held a JOIN held b USING (row_no) GROUP BY ALL)"""


def chart_tag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build word cloud data for the stored report's top 500 and top 50 tags, weighted by count."""
    return charts.build_tag_weights(
        export_top_tags(load_posts(spark, data_dir), create_scratch_folder(spark))
    )


CHART_TAG_WEIGHTS_SQL = f"""{POSTS_CTES}
SELECT rank, tag, tag_count::DOUBLE AS weight, rank <= 50 AS in_small_cloud FROM report WHERE rank <= 500"""


def chart_tag_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bar chart data with the number of related tags for each of the stored report's top 50 tags."""
    report = export_top_tags(
        load_posts(spark, data_dir),
        create_scratch_folder(spark),
        charts.SMALL_CHART_TAGS,
    )
    return charts.build_tag_degrees(report)


CHART_TAG_DEGREES_SQL = f"""{POSTS_CTES}
SELECT tag, len(related)::INT AS degree, rank AS popularity_rank,
    row_number() OVER (ORDER BY len(related) DESC, rank)::INT AS degree_rank
FROM report WHERE rank <= 50"""


def chart_degree_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree chart data ranked by tag popularity."""
    return chart_tag_degrees(spark, data_dir).select(
        F.col("popularity_rank").alias("rank"), "tag", "degree"
    )


CHART_DEGREE_BY_POPULARITY_SQL = (
    f"SELECT popularity_rank AS rank, tag, degree FROM ({CHART_TAG_DEGREES_SQL})"
)


def chart_degree_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree chart data ranked by descending degree."""
    return chart_tag_degrees(spark, data_dir).select(
        F.col("degree_rank").alias("rank"), "tag", "degree"
    )


CHART_DEGREE_RANKED_SQL = (
    f"SELECT degree_rank AS rank, tag, degree FROM ({CHART_TAG_DEGREES_SQL})"
)


def chart_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build line chart data for the archive's tag trend, in date order with month-day labels."""
    return charts.build_trend_series(
        compute_daily_trend(matching_posts(load_posts(spark, data_dir)))
    )


CHART_TREND_SERIES_SQL = f"""{POSTS_CTES}
SELECT row_number() OVER (ORDER BY day NULLS FIRST)::INT AS position, day, strftime(day, '%m-%d') AS label,
    user_count, rolling_average
FROM trend"""
