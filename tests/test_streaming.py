"""Tests for streaming queries fed one delivery at a time and restarted before each delivery."""

import os
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tagtide.jobs.refresh import IncrementalTagReport, IncrementalTagTrend
from tagtide.operators.watchlist import MAX_INLINE_TERMS
from tagtide.sources.filesystem import Location
from tagtide.sources.store import VersionedStore
from tagtide.sources.tables import TERM_SCHEMA
from tagtide.streaming import ingest, monitors, rankings, routing
from tagtide.streaming.feed import start_incremental_query, read_feed
from tests.builders import (
    at,
    crash_before_commit,
    make_feed_df,
    make_feed_table,
    post,
    write_lines,
)
from tests.comparison import assert_rows_equal, collect_rows


def crash_after_commit():
    """Return a patch that fails a job after its store commit but before Spark checkpoints the micro-batch as complete."""
    original_move_to = Location.move_to

    def move_and_fail(source, target):
        original_move_to(source, target)
        raise InterruptedError

    return mock.patch.object(Location, "move_to", move_and_fail)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def landings(spark, tmp_path):
    """Return a generator function that writes one Parquet file per delivery and yields the feed after each write."""

    def write_deliveries(messages):
        table = make_feed_table(messages)
        feed_dir = tmp_path / "feed"
        feed_dir.mkdir()
        for delivery in sorted(set(table["delivery"].to_pylist())):
            pq.write_table(
                table.filter(pc.field("delivery") == delivery), tmp_path / "incoming"
            )
            (tmp_path / "incoming").rename(feed_dir / f"{delivery}.parquet")
            yield read_feed(spark, str(feed_dir))

    return write_deliveries


def collect_state_per_delivery(feeds, job, read_state):
    """Run ``job`` on each delivery and return the sorted rows from ``read_state`` after each run."""
    states = []
    for feed in feeds:
        start_incremental_query(feed, job).awaitTermination()
        states.append(sorted(collect_rows(read_state()), key=repr))
    return states


@pytest.mark.parametrize("crash", [crash_before_commit, crash_after_commit])
def test_tag_alerts_are_emitted_exactly_once_across_crashes(
    spark, landings, out, crash
):
    job = monitors.PopularityAlerts(spark, out, min_count=3)
    for feed in landings(
        [
            post("#a #a", delivery=1),
            post("#a #b #b #b #c", delivery=2),
            post("#a #c", delivery=3),
        ]
    ):
        with crash(), pytest.raises(StreamingQueryException):
            start_incremental_query(feed, job).awaitTermination()
        start_incremental_query(feed, job).awaitTermination()
    assert_rows_equal(job.alerts(), [("a", 2, 3, 2), ("b", 2, 3, 0)])


def test_report_includes_cooccurrences_from_before_tag_reached_min_count(
    spark, landings, out
):
    job = IncrementalTagReport(spark, out, min_count=2)
    feeds = landings(
        [post("#a #b", delivery=1), post("#a", delivery=2), post("#b", delivery=3)]
    )
    assert collect_state_per_delivery(feeds, job, job.report) == [
        [],
        [("a", 2, ["a"])],
        [("a", 2, ["a", "b"]), ("b", 2, ["a", "b"])],
    ]


def test_late_message_updates_daily_count_and_later_rolling_averages(
    spark, landings, out
):
    events = [
        ("ann", "2024-03-04", 1),
        ("ann", "2024-03-05", 1),
        ("ann", "2024-03-04", 2),
        ("bob", "2024-03-04", 2),
    ]
    feeds = landings(
        [
            post("#Vote", name, day, country_code="US", delivery=delivery)
            for name, day, delivery in events
        ]
    )
    job = IncrementalTagTrend(spark, out)
    assert collect_state_per_delivery(feeds, job, job.trend)[-1] == [
        (date(2024, 3, 4), 2, 2.0),
        (date(2024, 3, 5), 1, 1.5),
    ]


def test_query_with_trigger_interval_keeps_running(spark, landings, out):
    job = monitors.PostDeduplicator(spark, out)
    feeds = landings([post("first", delivery=1), post("second", delivery=2)])
    query = start_incremental_query(next(feeds), job, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        next(feeds)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.posts().select("text"), [("first",), ("second",)])


def test_deduplicator_keeps_first_message_per_post_id(spark, landings, out):
    messages = [
        post("second", post_id=1, delivery=1, arrival_no=8),
        post("first", post_id=1, delivery=1, arrival_no=7),
        post("edited", post_id=1, delivery=2, arrival_no=1),
        post("first", post_id=2, delivery=2, arrival_no=2),
    ]
    job = monitors.PostDeduplicator(spark, out)
    states = collect_state_per_delivery(
        landings(messages), job, lambda: job.posts().select("post_id", "text")
    )
    assert states == [[(1, "first")], [(1, "first"), (2, "first")]]


def test_hourly_window_closes_when_watermark_reaches_its_end(spark, landings, out):
    messages = [
        post("early", time="2024-03-04 03:30", delivery=1),
        post("newest", time="2024-03-04 10:00", delivery=1),
        post("closed", time="2024-03-04 03:59:59", delivery=2),
        post("still open", time="2024-03-04 04:00", delivery=2),
        post("undated", delivery=2),
    ]
    job = monitors.HourlyCounts(spark, out)
    late_messages = collect_state_per_delivery(
        landings(messages), job, lambda: job.late_messages().select("text")
    )
    assert late_messages == [[], [("closed",), ("undated",)]]
    expected_hours = [
        (at("2024-03-04 03:00"), 1, 1),
        (at("2024-03-04 04:00"), 1, 0),
        (at("2024-03-04 10:00"), 1, 0),
    ]
    assert_rows_equal(job.hours(), [*expected_hours, (None, 0, 1)])


def test_late_message_merges_two_sessions(spark, landings, out):
    events = [
        ("08:00", 1, 1),
        ("10:00", 2, 1),
        ("11:00", 3, 1),
        ("10:30", 3, 2),
        ("11:30:01", 4, 2),
    ]
    feeds = landings(
        [
            post(time=f"2024-03-04 {time}", post_id=post_id, delivery=delivery)
            for time, post_id, delivery in events
        ]
    )
    job = monitors.PostingSessions(spark, out)
    before, after = collect_state_per_delivery(feeds, job, job.sessions)
    assert len(before) == len(after) == 3
    assert ("ann", at("2024-03-04 10:00"), at("2024-03-04 11:00"), 3, 2) in after


def test_top_gainer_can_drop_out_of_ranking(spark, landings, out):
    snapshots = [
        ("ann", 1, 0, 1),
        ("ann", 2, 9, 1),
        ("bob", 1, 0, 1),
        ("bob", 2, 5, 1),
        ("ann", 3, 1, 2),
    ]
    messages = [
        post(
            None,
            name,
            f"2024-03-0{day}",
            verified=True,
            followers_count=count,
            delivery=delivery,
        )
        for name, day, count, delivery in snapshots
    ]
    for feed, expected_top in zip(
        landings(messages), [(1, "ann", 9, 1), (1, "bob", 5, 0)]
    ):
        rankings.start_follower_growth(
            feed, out, gainers=1, active=1
        ).awaitTermination()
        assert_rows_equal(rankings.read_follower_growth(spark, out), [expected_top])


def test_account_outside_candidate_set_is_promoted_when_all_candidates_drop(
    spark, landings, out
):
    snapshots = [
        (f"u{gain}", day, gain * day, 1) for gain in range(1, 8) for day in (1, 2)
    ]
    snapshots += [("u7", 3, 0, 2), *((f"u{gain}", 3, 0, 3) for gain in (4, 5, 6))]
    messages = [
        post(
            None,
            name,
            f"2024-03-0{day}",
            verified=True,
            followers_count=count,
            delivery=delivery,
        )
        for name, day, count, delivery in snapshots
    ]
    for feed, expected_top in zip(
        landings(messages), [(1, "u7", 7, 0), (1, "u6", 6, 0), (1, "u3", 3, 0)]
    ):
        rankings.start_follower_growth(
            feed, out, gainers=1, active=1
        ).awaitTermination()
        assert_rows_equal(rankings.read_follower_growth(spark, out), [expected_top])
    assert VersionedStore(spark, out).read("accounts").count() == 7 + 1 + 3


def test_store_rejects_batches_from_different_checkpoint(spark, landings, out):
    job = monitors.PostDeduplicator(spark, out)
    job.apply_micro_batch(
        make_feed_df(spark, [post(delivery=1)]), "an earlier checkpoint", 0
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        start_incremental_query(
            next(landings([post(delivery=2)])), job
        ).awaitTermination()


def test_tag_outside_top_n_keeps_its_count_after_crash(spark, landings, out):
    events = [("#a #b", 1), ("#a", 1), ("#b #b", 2), ("#b", 2)]
    feeds = landings(
        [
            post(text, time="2024-03-04 07:00", delivery=delivery)
            for text, delivery in events
        ]
    )
    for feed, expected_top in zip(feeds, [("a", 2), ("b", 3)]):
        with crash_after_commit(), pytest.raises(StreamingQueryException):
            rankings.start_trending_tags(feed, out, limit=1).awaitTermination()
        rankings.start_trending_tags(feed, out, limit=1).awaitTermination()
        assert_rows_equal(
            rankings.read_trending_tags(spark, out).select("tag", "post_count"),
            [expected_top] * 4,
        )


def test_watchlist_above_inline_limit_matches_on_stream(spark, landings, out):
    terms = spark.createDataFrame(
        [(n, f"<{n}>", None) for n in range(MAX_INLINE_TERMS + 1)], TERM_SCHEMA
    )
    for feed in landings([post("<7> <7> <200>", delivery=1), post("<7>", delivery=2)]):
        routing.start_watchlist_matches(feed, terms, out).awaitTermination()
    matches = routing.read_watchlist_matches(spark, out)
    assert_rows_equal(
        matches.select("term_id", "arrival_no"), [(7, 0), (200, 0), (7, 1)]
    )


def test_files_are_ingested_exactly_once_regardless_of_age(spark, tmp_path, out):
    for mtime in (1_700_000_000, 1_000_000_000):
        for i in range(2):
            lines = [{"created_at": "2024-03-04"}, {}, " not json "]
            os.utime(
                write_lines(tmp_path / "in" / f"{mtime}-{i}", lines), (mtime, mtime)
            )
        ingest.start_ingest(
            spark, str(tmp_path / "in"), out, files_per_batch=1
        ).awaitTermination()
    ingest.start_ingest(spark, f"file://{tmp_path}/in/", out).awaitTermination()
    assert_rows_equal(
        ingest.read_ingested(spark, out).select("day"),
        [(date(2024, 3, 4),), (None,)] * 4,
    )
    assert_rows_equal(ingest.read_quarantine(spark, out), [(" not json ",)] * 4)
    assert len(list(Path(out, "loaded", "table=posts").iterdir())) == 2


def test_read_ingested_ignores_uncommitted_files(spark, tmp_path, out):
    write_lines(tmp_path / "in" / "a.json", [{"created_at": "2024-03-04"}])
    ingest.start_ingest(spark, str(tmp_path / "in"), out).awaitTermination()
    (committed_file,) = Path(out).rglob("part-*.parquet")
    committed_file.with_name("part-uncommitted.parquet").write_bytes(
        committed_file.read_bytes()
    )
    assert ingest.read_ingested(spark, out).count() == 1
