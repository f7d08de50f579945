"""Intermediate results of the tag trend pipeline, for tracing a daily value back to its inputs."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.functions.fields import parse_instant
from tagtide.functions.posts import is_from_country, text_contains, post_day
from tagtide.operators import trends
from tagtide.plans.sql_views import POST_FIELDS, US_PREDICATE, LINES_CTES, POSTS_CTES
from tagtide.sources import csv_reports
from tagtide.sources.json_lines import parse_line
from tagtide.sources.scratch import create_scratch_folder
from tagtide.sources.tables import load_lines, load_posts


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's raw timestamp string alongside its parsed value."""
    posts = load_lines(spark, data_dir).select("line_id", F.inline(parse_line("line")))
    raw_time = F.col("created_at")
    return posts.select(
        "line_id",
        raw_time.alias("raw_time"),
        parse_instant(raw_time).alias("created_at"),
    )


PARSED_TIMES_SQL = f"{LINES_CTES} SELECT line_id, raw_time, created_at FROM p"


def post_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's timestamp and the day derived from it."""
    return load_posts(spark, data_dir).select("post_id", "created_at", post_day())


POST_DAYS_SQL = f"{POSTS_CTES} SELECT post_id, created_at, day FROM p"


def posts_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that contain the tracked text, regardless of country."""
    return load_posts(spark, data_dir).filter(text_contains(defaults.TRACKED_TEXT))


POSTS_WITH_TEXT_SQL = (
    f"{POSTS_CTES} SELECT post_id, {POST_FIELDS} FROM p WHERE contains(text, '#Vote')"
)


def posts_from_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts from the tracked country, regardless of text."""
    return load_posts(spark, data_dir).filter(is_from_country(defaults.TRACKED_COUNTRY))


POSTS_FROM_COUNTRY_SQL = (
    f"{POSTS_CTES} SELECT post_id, {POST_FIELDS} FROM p WHERE {US_PREDICATE}"
)


def sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day and account of each post that matches both the tracked text and country."""
    return trends.matching_posts(load_posts(spark, data_dir)).select(
        post_day(), "screen_name"
    )


SIGHTINGS_SQL = f"{POSTS_CTES} SELECT day, screen_name FROM hit"


def accounts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct accounts with a matching post on each day."""
    return trends.count_daily_users(trends.matching_posts(load_posts(spark, data_dir)))


ACCOUNTS_PER_DAY_SQL = f"{POSTS_CTES} SELECT day, user_count FROM trend"


def rolling_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's final trend: the rolling average of each daily count and the seven preceding ones."""
    return trends.with_rolling_average(accounts_per_day(spark, data_dir)).drop(
        "user_count"
    )


ROLLING_AVERAGES_SQL = f"{POSTS_CTES} SELECT day, rolling_average FROM trend"


def trend_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trend to a single CSV file and read its records back with their row numbers."""
    path = posixpath.join(create_scratch_folder(spark), "trend")
    csv_reports.write_trend(rolling_averages(spark, data_dir), path)
    return csv_reports.read_ordered_csv(spark, path, csv_reports.TREND_SCHEMA)


TREND_FILE_RECORDS_SQL = f"""{POSTS_CTES}
SELECT row_number() OVER (ORDER BY trend.day NULLS FIRST)::INT AS rank, day || 'T00:00:00.000Z' AS day,
    rolling_average
FROM trend"""
