"""Export jobs that write a single result for downstream consumers and return it as stored.

Each job writes a named ``Output`` in the output directory. A rerun overwrites it.
"""

from pyspark.sql import DataFrame

from tagtide import defaults
from tagtide.operators.hashtags import tag_usage
from tagtide.operators.line_quality import (
    audit_lines,
    get_rejected_lines,
    summarize_shards,
)
from tagtide.operators.related import build_related_tag_report, build_top_tags_report
from tagtide.operators.sketches import audience_sketches
from tagtide.operators.tag_series import compute_trends_by_country
from tagtide.operators.trends import matching_posts
from tagtide.sources import csv_reports, json_lines
from tagtide.sources.filesystem import SUCCESS_MARKER_OPTIONS
from tagtide.sources.outputs import Output
from tagtide.sources.scratch import materialize, scratch_scope

TAG_USAGE = "tag_usage"
TAG_REPORT = "tag_report"
MATCHING_POSTS = "matching_posts"
TAG_TRENDS = "tag_trends"
AUDIENCE_SKETCHES = "audience_sketches"
QUARANTINE = "quarantine"


def _write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    output = Output(df.sparkSession, output_dir, name)
    with output.replacing() as path:
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(output.path)


def _write_report(report: DataFrame, output_dir: str) -> DataFrame:
    output = Output(report.sparkSession, output_dir, TAG_REPORT)
    with output.replacing() as path:
        csv_reports.write_tag_report(report, path)
    return csv_reports.read_tag_report(report.sparkSession, output.path)


def export_tag_usage(posts: DataFrame, output_dir: str) -> DataFrame:
    """Export usage counts for every hashtag as CSV, with no minimum count."""
    output = Output(posts.sparkSession, output_dir, TAG_USAGE)
    usage = tag_usage(posts)
    with output.replacing() as path:
        csv_reports.write_csv(usage, path)
    return csv_reports.read_csv(posts.sparkSession, output.path, usage.schema.toDDL())


@scratch_scope()
def export_tag_report(
    posts: DataFrame,
    output_dir: str,
    min_count: int = defaults.POPULAR_MIN_COUNT,
    *,
    clean_related: bool = False,
    include_self: bool = True,
) -> DataFrame:
    """Export the full hashtag report for typed posts as CSV."""
    report = build_related_tag_report(
        posts, min_count, clean_related=clean_related, include_self=include_self
    )
    return _write_report(report, output_dir)


@scratch_scope()
def export_top_tags(
    posts: DataFrame,
    output_dir: str,
    top: int = defaults.TOP_TAGS,
    min_count: int = defaults.POPULAR_MIN_COUNT,
) -> DataFrame:
    """Export the ``top`` rows of the hashtag report for typed posts as CSV, with complete related-tag lists."""
    return _write_report(build_top_tags_report(posts, top, min_count), output_dir)


def export_matching_posts(
    posts: DataFrame,
    output_dir: str,
    needle: str = defaults.TRACKED_TEXT,
    country: str = defaults.TRACKED_COUNTRY,
) -> DataFrame:
    """Export the posts that match a trend's filters as JSON Lines, readable by all three report jobs."""
    output = Output(
        posts.sparkSession, output_dir, MATCHING_POSTS, needle=needle, country=country
    )
    with output.replacing() as path:
        json_lines.write_posts(matching_posts(posts, needle, country), path)
    return json_lines.read_posts_with_ids(posts.sparkSession, output.path)


def export_tag_trends(posts: DataFrame, output_dir: str) -> DataFrame:
    """Export the trend for each tag and country as Parquet, sorted by tag so lookups can skip row groups."""
    trends = compute_trends_by_country(posts).sortWithinPartitions(
        "tag", "country_code", "day"
    )
    return _write_table(trends, output_dir, TAG_TRENDS)


def export_audience_sketches(
    posts: DataFrame, output_dir: str, min_count: int = defaults.POPULAR_MIN_COUNT
) -> DataFrame:
    """Export one sketch of distinct accounts per popular tag and day as Parquet."""
    return _write_table(
        audience_sketches(posts, min_count), output_dir, AUDIENCE_SKETCHES
    )


def validate_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine invalid raw lines as Parquet and return error counts per shard."""
    audit = materialize(audit_lines(lines))
    _write_table(get_rejected_lines(audit), output_dir, QUARANTINE)
    return summarize_shards(audit)
