"""Batch jobs that build the three CSV reports from raw JSON Lines.

Each step writes a named ``Output`` in the output directory. A rerun overwrites it.
"""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.operators.baskets import count_basket_tags
from tagtide.operators.growth import follower_growth
from tagtide.operators.hashtags import count_tags, filter_popular_tags
from tagtide.operators.lookup import Lookup
from tagtide.operators.related import (
    build_related_pairs,
    build_report_baskets,
    build_report_from_pairs,
    rank_report_tags,
)
from tagtide.operators.trends import compute_daily_trend, matching_posts
from tagtide.sources import csv_reports
from tagtide.sources.filesystem import compute_input_fingerprint
from tagtide.sources.json_lines import read_posts, read_prefiltered_posts, shard_paths
from tagtide.sources.outputs import Output
from tagtide.sources.scratch import materialize, scratch_scope

POPULAR_TAGS = "popular_tags"
RELATED_TAGS = "related_tags"
HASHTAG_REPORT = "hashtag_report"
FOLLOWER_GROWTH = "follower_growth"
TAG_TREND = "tag_trend"
REPORTS = (HASHTAG_REPORT, FOLLOWER_GROWTH, TAG_TREND)


@dataclass(frozen=True)
class ReportSettings:
    """Parameters for all three reports."""

    min_count: int = defaults.POPULAR_MIN_COUNT
    top: int = defaults.TOP_TAGS
    gainers: int = defaults.TOP_GAINERS
    active: int = defaults.TOP_ACTIVE
    verified_key: str = defaults.VERIFIED_KEY
    needle: str = defaults.TRACKED_TEXT
    country: str = defaults.TRACKED_COUNTRY


def _build_output(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output_dir: str,
    name: str,
    **settings: object,
) -> Output:
    """Build an ``Output`` that is considered finished only for the same input files and settings."""
    fingerprint = compute_input_fingerprint(
        spark, [inputs] if isinstance(inputs, str) else inputs
    )
    return Output(spark, output_dir, name, corpus=fingerprint, **settings)


def run_popular_tags(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    min_count: int = defaults.POPULAR_MIN_COUNT,
) -> DataFrame:
    """Count the hashtags in a directory of raw posts, write the popular ones and return them as stored."""
    output = _build_output(
        spark, input_dir, output_dir, POPULAR_TAGS, min_count=min_count
    )
    with output.replacing() as path:
        csv_reports.write_tag_counts(
            filter_popular_tags(count_tags(read_posts(spark, input_dir)), min_count),
            path,
        )
    return csv_reports.read_tag_counts(spark, output.path)


@scratch_scope()
def run_related_tags(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    min_count: int = defaults.POPULAR_MIN_COUNT,
    *,
    resume: bool = False,
) -> DataFrame:
    """Write the popular tags and the full hashtag report, parsing the raw posts once, and return the report.

    With ``resume``, reuse the popular tag counts if a previous run completed them for the same input files
    and threshold.
    """
    counts_output = _build_output(
        spark, input_dir, output_dir, POPULAR_TAGS, min_count=min_count
    )
    baskets = materialize(build_report_baskets(read_posts(spark, input_dir)))
    if not (resume and counts_output.is_finished()):
        with counts_output.replacing() as path:
            csv_reports.write_tag_counts(
                filter_popular_tags(count_basket_tags(baskets), min_count), path
            )
    popular = Lookup.measure(
        csv_reports.read_tag_counts(spark, counts_output.path), "tag", "tag_count"
    )
    report_output = Output(spark, output_dir, RELATED_TAGS, min_count=min_count)
    with report_output.replacing() as path:
        csv_reports.write_tag_report(
            build_report_from_pairs(build_related_pairs(baskets, popular), popular),
            path,
        )
    return csv_reports.read_tag_report(spark, report_output.path)


def run_hashtag_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    min_count: int = defaults.POPULAR_MIN_COUNT,
    top: int = defaults.TOP_TAGS,
    *,
    resume: bool = False,
) -> DataFrame:
    """Run ``run_related_tags``, then write the ``top`` tags to a single file and return them."""
    output = _build_output(
        spark, input_dir, output_dir, HASHTAG_REPORT, min_count=min_count, top=top
    )
    report = run_related_tags(spark, input_dir, output_dir, min_count, resume=resume)
    return _write_ranking(
        rank_report_tags(report, top), output, csv_reports.TAG_REPORT_SCHEMA
    )


@scratch_scope()
def run_follower_growth(
    spark: SparkSession,
    shards: Sequence[str],
    output_dir: str,
    gainers: int = defaults.TOP_GAINERS,
    active: int = defaults.TOP_ACTIVE,
    verified_key: str = defaults.VERIFIED_KEY,
) -> DataFrame:
    """Write the top verified gainers to a single ``name,gain,flag`` file and return them as stored."""
    settings = {"gainers": gainers, "active": active, "verified_key": verified_key}
    output = _build_output(spark, shards, output_dir, FOLLOWER_GROWTH, **settings)
    posts = read_posts(spark, shards, keep_malformed=True, verified_key=verified_key)
    return _write_ranking(
        follower_growth(posts, gainers, active), output, csv_reports.GROWTH_SCHEMA
    )


def run_tag_trend(
    spark: SparkSession,
    shards: Sequence[str],
    output_dir: str,
    needle: str = defaults.TRACKED_TEXT,
    country: str = defaults.TRACKED_COUNTRY,
) -> DataFrame:
    """Write the trend for a search text and country to a single ``day,average`` file and return it as stored."""
    output = _build_output(
        spark, shards, output_dir, TAG_TREND, needle=needle, country=country
    )
    matches = matching_posts(
        read_prefiltered_posts(spark, shards, needle, country), needle, country
    )
    with output.replacing() as path:
        csv_reports.write_trend(compute_daily_trend(matches), path)
    return csv_reports.read_trend(spark, output.path)


def _write_ranking(ranking: DataFrame, output: Output, schema: str) -> DataFrame:
    with output.replacing() as path:
        csv_reports.write_ordered_csv(
            ranking, path, "rank", ranking.drop("rank").columns
        )
    return csv_reports.read_ordered_csv(ranking.sparkSession, output.path, schema)


def publish_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    names: Sequence[str] = REPORTS,
    settings: ReportSettings = ReportSettings(),
    *,
    shard_suffix: str = defaults.SHARD_SUFFIX,
    shard_count: int | None = None,
) -> list[str]:
    """Build the requested reports that are not yet published and return their names.

    A report is published once it has been fully written from the same input files and settings. The run
    stops at the first failure, and the next run resumes from there. All reports read the entire directory,
    unless ``shard_count`` limits the follower and trend reports to that many numbered shards.
    """
    prefix = posixpath.join(input_dir, defaults.SHARD_PREFIX)
    shards = (
        [input_dir]
        if shard_count is None
        else shard_paths(prefix, shard_suffix, shard_count)
    )
    jobs = {
        HASHTAG_REPORT: (
            partial(run_hashtag_report, resume=True),
            input_dir,
            ("min_count", "top"),
        ),
        FOLLOWER_GROWTH: (
            run_follower_growth,
            shards,
            ("gainers", "active", "verified_key"),
        ),
        TAG_TREND: (run_tag_trend, shards, ("needle", "country")),
    }
    newly_published = []
    for name in names:
        run_job, inputs, param_names = jobs[name]
        job_kwargs = {
            param_name: getattr(settings, param_name) for param_name in param_names
        }
        if not _build_output(
            spark, inputs, output_dir, name, **job_kwargs
        ).is_finished():
            run_job(spark, inputs, output_dir, **job_kwargs)
            newly_published.append(name)
    return newly_published


def read_published(spark: SparkSession, output_dir: str) -> DataFrame:
    """Union all three reports into columns ``report``, ``position``, ``subject``, ``amount`` and ``detail``."""

    def read_report(name: str) -> DataFrame:
        path = Output(spark, output_dir, name).path
        df = csv_reports.read_ordered_csv(
            spark, path, "subject string, amount double, detail string"
        )
        return df.select(F.lit(name).alias("report"), "*").withColumnRenamed(
            "rank", "position"
        )

    return reduce(DataFrame.unionByName, map(read_report, REPORTS))
