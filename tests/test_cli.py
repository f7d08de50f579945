"""Tests that the CLI runs each job and reports failures through its exit code."""

import shutil

import pytest

from tagtide.cli import main
from tagtide.jobs.archive import Archive
from tagtide.jobs.refresh import IncrementalTagTrend
from tagtide.plans import ingestion, streams, trends
from tagtide.streaming.ingest import read_ingested
from tagtide.streaming.rankings import read_follower_growth
from tagtide.streaming.routing import read_watchlist_matches
from tests.builders import read_part_file_lines, write_lines
from tests.comparison import assert_matches_sql

SAMPLE_POST = {
    "created_at": "2024-03-04T10:00:00Z",
    "screen_name": "ann",
    "text": "#a #b #a",
    "verified": True,
    "followers_count": 3,
    "country_code": "BR",
}


@pytest.fixture
def corpus(tmp_path):
    write_lines(tmp_path / "in" / "part-00000.json", [SAMPLE_POST])
    return str(tmp_path / "in")


@pytest.fixture
def out(spark, tmp_path):
    return tmp_path / "out"


@pytest.fixture
def landed(awkward_dir, tmp_path):
    (tmp_path / "feed").mkdir()
    shutil.copy(f"{awkward_dir}/post_feed.parquet", tmp_path / "feed")
    return str(tmp_path / "feed")


def run(command, source, out, *options):
    assert main([command, source, "--output", str(out), *options]) == 0


@pytest.mark.parametrize(
    ("command", "options", "folder", "expected"),
    [
        (
            "hashtag-report",
            ["--min-count", "1", "--top", "1"],
            "hashtag_report",
            "a,2,a b",
        ),
        ("follower-growth", ["--gainers", "5"], "follower_growth", "ann,0,1"),
        (
            "tag-trend",
            ["--text", "#b", "--country", "BR"],
            "tag_trend",
            "2024-03-04T00:00:00.000Z,1.0",
        ),
        ("publish", ["--shards", "1"], "follower_growth", "ann,0,1"),
        (
            "publish",
            ["--text", "#b", "--country", "BR"],
            "tag_trend",
            "2024-03-04T00:00:00.000Z,1.0",
        ),
    ],
)
def test_report_commands(spark, corpus, out, command, options, folder, expected):
    run(command, corpus, out, *options)
    assert read_part_file_lines(out / folder) == [expected]


def test_alternate_verified_key_can_be_configured_or_repaired(spark, tmp_path, out):
    write_lines(
        tmp_path / "in" / "part-00000.json",
        [{"screen_name": "ann", "Verified": "TRUE", "followers_count": 3}],
    )
    corpus = str(tmp_path / "in")
    run("follower-growth", corpus, out, "--verified-key", "Verified")
    run("ingest", corpus, out, "--verified-key", "Verified")
    run("repair", corpus, out)
    assert read_part_file_lines(out / "follower_growth") == ["ann,0,1"]
    assert read_ingested(spark, str(out)).first().verified
    assert read_part_file_lines(out / "corpus") == [
        '{"screen_name":"ann","verified":true,"followers_count":3}'
    ]


def test_failed_report_returns_exit_code_one(corpus, out):
    assert main(["publish", corpus, "--output", str(out), "--shards", "2"]) == 1


def test_ingest_and_extract_commands(spark, corpus, out):
    run("ingest", corpus, out)
    assert read_ingested(spark, str(out)).count() == 1
    run("extract", str(out / "loaded"), out, "--text", "#b", "--country", "BR")
    assert len(read_part_file_lines(out / "matching_posts")) == 1


def test_merge_command(spark, awkward_dir, landed, out):
    run("merge", landed, out, "--archive", f"{awkward_dir}/posts.parquet")
    assert_matches_sql(
        Archive(spark, str(out)).read(), ingestion.MERGE_POST_FEED_SQL, awkward_dir
    )


def test_refresh_command(spark, awkward_dir, landed, out):
    run(
        "refresh",
        landed,
        out,
        "--job",
        "tag-trend",
        "--archive",
        f"{awkward_dir}/posts.parquet",
    )
    assert_matches_sql(
        IncrementalTagTrend(spark, str(out)).changes_since(1),
        ingestion.REFRESH_TAG_TREND_SQL,
        awkward_dir,
    )


def test_stream_commands(spark, awkward_dir, landed, out):
    run("stream", landed, out / "trend", "--job", "tag-trend")
    run("stream", landed, out / "growth", "--job", "follower-growth")
    run(
        "stream-watchlist",
        landed,
        out / "watch",
        "--terms",
        f"{awkward_dir}/watch_terms.parquet",
    )
    results_by_sql = {
        streams.STREAM_TAG_TREND_SQL: IncrementalTagTrend(
            spark, str(out / "trend")
        ).trend(),
        streams.STREAM_FOLLOWER_GROWTH_SQL: read_follower_growth(
            spark, str(out / "growth")
        ),
        streams.STREAM_WATCHLIST_MATCHES_SQL: read_watchlist_matches(
            spark, str(out / "watch")
        ),
    }
    for sql, result_df in results_by_sql.items():
        assert_matches_sql(result_df, sql, awkward_dir)


def test_plans_can_be_listed_and_run(spark, awkward_dir, out, capsys):
    assert main(["plans"]) == 0 and "daily_users" in capsys.readouterr().out
    run("plan", awkward_dir, out, "--name", "daily_users")
    assert_matches_sql(
        spark.read.parquet(str(out)), trends.DAILY_USERS_SQL, awkward_dir
    )
