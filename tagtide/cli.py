"""Command-line interface. Each command runs one job and exits with status 1 on failure."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from itertools import groupby

from pyspark.sql import SparkSession

from tagtide import defaults
from tagtide.jobs import refresh, reports
from tagtide.jobs.archive import Archive
from tagtide.jobs.charts import publish_charts
from tagtide.jobs.exports import export_matching_posts
from tagtide.jobs.repair import repair_corpus
from tagtide.plans.catalog import discover_plans
from tagtide.session import build_session
from tagtide.sources.tables import ARCHIVE_SCHEMA, FEED_SCHEMA, TERM_SCHEMA, read_table
from tagtide.streaming import ingest, monitors, rankings, routing
from tagtide.streaming.feed import start_incremental_query, read_feed

logger = logging.getLogger("tagtide")

_CommandHandler = Callable[[SparkSession, argparse.Namespace], None]

_REFRESH_JOBS = {
    "hashtag-report": lambda spark, args: refresh.IncrementalTagReport(
        spark, args.output, args.min_count
    ),
    "account-gains": lambda spark, args: refresh.IncrementalAccountGains(
        spark, args.output
    ),
    "tag-trend": lambda spark, args: refresh.IncrementalTagTrend(
        spark, args.output, args.needle, args.country
    ),
}
_STREAMING_JOBS = {
    **_REFRESH_JOBS,
    "popularity-alerts": lambda spark, args: monitors.PopularityAlerts(
        spark, args.output, args.min_count
    ),
    "first-sightings": lambda spark, args: monitors.PostDeduplicator(
        spark, args.output
    ),
    "hourly-counts": lambda spark, args: monitors.HourlyCounts(spark, args.output),
    "sessions": lambda spark, args: monitors.PostingSessions(spark, args.output),
}
_RANKING_STREAMS = {
    "follower-growth": lambda feed, args: rankings.start_follower_growth(
        feed, args.output, args.interval, gainers=args.gainers, active=args.active
    ),
    "trending-tags": lambda feed, args: rankings.start_trending_tags(
        feed, args.output, args.interval
    ),
}


def _run_hashtag_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the top hashtags and their co-occurring tags from a directory of JSON Lines files."""
    reports.run_hashtag_report(
        spark, args.input, args.output, args.min_count, args.top, resume=args.resume
    )


def _run_follower_growth(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank the verified accounts in JSON Lines shards by follower growth."""
    reports.run_follower_growth(
        spark, args.input, args.output, args.gainers, args.active, args.verified_key
    )


def _run_tag_trend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Track the daily number of accounts in one country that mention a search text, from JSON Lines shards."""
    reports.run_tag_trend(spark, args.input, args.output, args.needle, args.country)


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the three reports from a directory of shards, skipping any that are already published."""
    settings = reports.ReportSettings(
        *(getattr(args, field.name) for field in fields(reports.ReportSettings))
    )
    shard_options = {"shard_suffix": args.suffix, "shard_count": args.shards}
    reports.publish_reports(
        spark, args.input, args.output, settings=settings, **shard_options
    )


def _run_charts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the data for the five charts from a directory of published reports."""
    publish_charts(spark, args.input, args.output)


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Normalize the keys and timestamps in a directory of shards and quarantine malformed lines."""
    repair_corpus(spark, args.input, args.output)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new JSON Lines files from a directory into a typed table partitioned by day."""
    query = ingest.start_ingest(
        spark, args.input, args.output, args.interval, verified_key=args.verified_key
    )
    query.awaitTermination()


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the posts that match a trend's search text and country from a Parquet archive to JSON Lines."""
    export_matching_posts(
        read_table(spark, args.input, ARCHIVE_SCHEMA),
        args.output,
        args.needle,
        args.country,
    )


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a Parquet feed into the stored archive."""
    archive = Archive(spark, args.output)
    archive.load(read_table(spark, args.archive, ARCHIVE_SCHEMA))
    archive.merge(read_table(spark, args.input, FEED_SCHEMA))


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a stored result with new deliveries from a Parquet feed."""
    job = _REFRESH_JOBS[args.job](spark, args)
    if args.archive:
        job.load_archive(read_table(spark, args.archive, ARCHIVE_SCHEMA))
    logger.info(
        "applied deliveries %s",
        job.apply_deliveries(read_table(spark, args.input, FEED_SCHEMA)),
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming query that updates a stored result as deliveries arrive in a directory."""
    feed = read_feed(spark, args.input)
    if args.job in _RANKING_STREAMS:
        query = _RANKING_STREAMS[args.job](feed, args)
    else:
        query = start_incremental_query(
            feed, _STREAMING_JOBS[args.job](spark, args), args.interval
        )
    query.awaitTermination()


def _run_stream_watchlist(spark: SparkSession, args: argparse.Namespace) -> None:
    """Route messages arriving in a directory to the watchlist terms they match."""
    feed = read_feed(spark, args.input)
    terms = read_table(spark, args.terms, TERM_SCHEMA)
    routing.start_watchlist_matches(
        feed, terms, args.output, args.interval
    ).awaitTermination()


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a dataset directory and write the result to a new Parquet directory."""
    (plan,) = (plan for plan in discover_plans() if plan.name == args.name)
    plan.run(spark, args.input).write.parquet(args.output)


def _list_plans() -> None:
    for topic, plans in groupby(discover_plans(), key=lambda plan: plan.topic):
        print(topic)
        for plan in plans:
            print(f"  {plan.name:32} {plan.summary}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tagtide", description="Hashtag, follower and trend analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("plans", help="List the ready-made queries.")

    def add_command(
        name: str, handler: _CommandHandler, nargs: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", nargs=nargs)
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.set_defaults(handler=handler)
        return subparser

    hashtag_cmd = add_command("hashtag-report", _run_hashtag_report)
    hashtag_cmd.add_argument(
        "--resume",
        action="store_true",
        help="reuse the finished counts of a stopped run",
    )

    growth_cmd = add_command("follower-growth", _run_follower_growth, nargs="+")
    trend_cmd = add_command("tag-trend", _run_tag_trend, nargs="+")

    publish_cmd = add_command("publish", _run_publish)
    publish_cmd.add_argument(
        "--shards",
        type=int,
        help="hold growth and trend to this many shards; by default all",
    )
    publish_cmd.add_argument(
        "--suffix", default=defaults.SHARD_SUFFIX, help="what follows a shard's number"
    )
    add_command("charts", _run_charts)
    add_command("repair", _run_repair)

    ingest_cmd = add_command("ingest", _run_ingest)
    extract_cmd = add_command("extract", _run_extract)
    add_command("merge", _run_merge).add_argument(
        "--archive", required=True, help="Parquet posts to start from"
    )

    refresh_cmd = add_command("refresh", _run_refresh)
    refresh_cmd.add_argument("--job", required=True, choices=_REFRESH_JOBS)
    refresh_cmd.add_argument("--archive", help="Parquet posts to start from")

    stream_cmd = add_command("stream", _run_stream)
    watchlist_cmd = add_command("stream-watchlist", _run_stream_watchlist)
    stream_cmd.add_argument(
        "--job", required=True, choices=[*_STREAMING_JOBS, *_RANKING_STREAMS]
    )
    watchlist_cmd.add_argument(
        "--terms", required=True, help="Parquet table of watched searches"
    )

    for cmd in (hashtag_cmd, publish_cmd, refresh_cmd, stream_cmd):
        cmd.add_argument(
            "--min-count",
            type=int,
            default=defaults.POPULAR_MIN_COUNT,
            help="popularity threshold",
        )
    for cmd in (hashtag_cmd, publish_cmd):
        cmd.add_argument(
            "--top", type=int, default=defaults.TOP_TAGS, help="tags in the final file"
        )
    for cmd in (growth_cmd, publish_cmd, stream_cmd):
        cmd.add_argument(
            "--gainers",
            type=int,
            default=defaults.TOP_GAINERS,
            help="accounts in the report",
        )
        cmd.add_argument(
            "--active",
            type=int,
            default=defaults.TOP_ACTIVE,
            help="accounts that count as active",
        )
    for cmd in (growth_cmd, publish_cmd, ingest_cmd):
        cmd.add_argument(
            "--verified-key",
            default=defaults.VERIFIED_KEY,
            help="how the posts spell that key",
        )
    for cmd in (trend_cmd, publish_cmd, extract_cmd, refresh_cmd, stream_cmd):
        cmd.add_argument(
            "--text",
            dest="needle",
            default=defaults.TRACKED_TEXT,
            help="literal text to follow",
        )
        cmd.add_argument(
            "--country",
            default=defaults.TRACKED_COUNTRY,
            help="country that the trend follows",
        )
    for cmd in (ingest_cmd, stream_cmd, watchlist_cmd):
        cmd.add_argument(
            "--interval", help='such as "5 minutes"; without it, catch up and stop'
        )

    plan_names = [plan.name for plan in discover_plans()]
    add_command("plan", _run_plan).add_argument(
        "--name", required=True, choices=plan_names, metavar="NAME", help="see: plans"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "plans":
        _list_plans()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.handler(build_session(args.master), args)
    except Exception:
        logger.exception("%s failed", args.command)
        return 1
    return 0
