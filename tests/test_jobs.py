"""Tests for batch job outputs, reruns and recovery from partial failures."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tagtide.cli import main
from tagtide.jobs import exports, reports
from tagtide.jobs.archive import Archive
from tagtide.jobs.charts import publish_charts
from tagtide.jobs.refresh import (
    IncrementalAccountGains,
    IncrementalTagReport,
    IncrementalTagTrend,
)
from tagtide.jobs.repair import repair_corpus
from tagtide.operators.hashtags import count_tags
from tagtide.sources.json_lines import read_posts
from tagtide.sources.outputs import Output
from tagtide.sources.tables import LINE_SCHEMA
from tests.builders import (
    at,
    crash_before_commit,
    make_feed_df,
    read_part_file_lines,
    post,
    make_posts_df,
    make_posts_df_from_texts,
    write_lines,
)
from tests.comparison import assert_rows_equal, recorded_plans, collect_rows

# Deliberately truncated.
MALFORMED_JSON_LINE = '{"text": "#a'


@pytest.fixture
def corpus(tmp_path):
    common_fields = {"verified": "TRUE", "country_code": "US", "screen_name": "ann"}
    first_post = {
        **common_fields,
        "text": '#Vote #a,"b ' * 1000,
        "created_at": "2024-03-04T23:59:59Z",
        "followers_count": 5,
    }
    second_post = {
        **common_fields,
        "text": "#Vote #c",
        "created_at": "2024-03-06 00:00:00",
        "followers_count": "12",
    }
    write_lines(tmp_path / "in" / "part-00000.json", [first_post, MALFORMED_JSON_LINE])
    write_lines(
        tmp_path / "in" / "part-00001.json",
        [second_post, {"text": "#Vote", "place_type": "US"}],
    )
    return tmp_path / "in"


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_hashtag_report_writes_three_outputs_and_rerun_replaces_them(
    spark, corpus, out
):
    reports.run_hashtag_report(spark, str(corpus), str(out), min_count=1)
    reports.run_hashtag_report(spark, str(corpus), str(out), top=1)
    assert sorted(read_part_file_lines(out / "popular_tags")) == [
        '"a,""b",1000',
        "Vote,1002",
    ]
    assert sorted(read_part_file_lines(out / "related_tags")) == [
        '"a,""b",1000,"Vote a,""b"',
        'Vote,1002,"Vote a,""b"',
    ]
    assert read_part_file_lines(out / "hashtag_report") == ['Vote,1002,"Vote a,""b"']
    (previous_path,) = Output(spark, str(out), "hashtag_report").earlier_paths()
    assert len(read_part_file_lines(Path(previous_path))) == 3


def test_output_directory_with_unrelated_files_is_not_overwritten(spark, corpus, out):
    notes_path = write_lines(out / "popular_tags" / "notes.txt", ["keep me"])
    with pytest.raises(FileExistsError, match="notes.txt"):
        reports.run_popular_tags(spark, str(corpus), str(out))
    assert Path(notes_path).exists()


def test_rerun_replaces_previous_output_at_same_path(spark, tmp_path, out):
    for name, day in (("ann", "2024-03-04"), ("bob", "2024-03-05")):
        fields = {
            "text": f"#{name}",
            "verified": True,
            "followers_count": 1,
            "country_code": "US",
        }
        shard_path = write_lines(
            tmp_path / name / "part-00000.json",
            [{"screen_name": name, "created_at": day, **fields}],
        )
        settings = reports.ReportSettings(min_count=1, needle="#")
        assert reports.publish_reports(
            spark, str(tmp_path / name), str(out), settings=settings
        ) == [*reports.REPORTS]
        exports.export_matching_posts(read_posts(spark, shard_path), str(out), "#")
        exports.export_tag_trends(read_posts(spark, shard_path), str(out))
    output_names = ("popular_tags", *reports.REPORTS)
    expected = [
        ("bob", "1"),
        ("bob", "1", "bob"),
        ("bob", "0", "1"),
        ("2024-03-05T00:00:00.000Z", "1.0"),
    ]
    assert [collect_rows(spark.read.csv(str(out / name))) for name in output_names] == [
        [row] for row in expected
    ]
    assert_rows_equal(
        count_tags(read_posts(spark, str(out / "matching_posts"))), [("bob", 1)]
    )
    assert_rows_equal(
        spark.read.parquet(str(out / "tag_trends")).select("tag"), [("bob",)]
    )


def test_resume_reuses_only_completed_counts_with_same_corpus_and_threshold(
    spark, corpus, out
):
    def resume_report():
        report_df = reports.run_related_tags(
            spark, str(corpus), str(out), min_count=1001, resume=True
        )
        return collect_rows(report_df), len(
            Output(spark, str(out), "popular_tags").earlier_paths()
        )

    reports.run_popular_tags(spark, str(corpus), str(out), min_count=1)
    assert resume_report() == resume_report() == ([("Vote", 1002, ["Vote"])], 1)
    write_lines(corpus / "part-00002.json", [{"text": "#Vote"}])
    assert resume_report() == ([("Vote", 1003, ["Vote"])], 2)


def test_publish_reads_all_shards_and_keeps_last_value_of_duplicate_json_key(
    spark, tmp_path, out
):
    for i in range(40):
        line = f'{{"text": "x", "text": "#Vote", "country_code": "US", "screen_name": "u{i}"}}'
        write_lines(tmp_path / "in" / f"part-{i:05d}.json", [line])
    reports.publish_reports(spark, str(tmp_path / "in"), str(out), ["tag_trend"])
    assert read_part_file_lines(out / "tag_trend") == [",40.0"]


def test_publish_scans_baskets_once_for_related_tags_without_broadcast(
    spark, no_broadcast, corpus, out
):
    with recorded_plans() as plans:
        reports.publish_reports(spark, str(corpus), str(out), ["hashtag_report"])
    assert max(plan.count("FileScan parquet") for plan in plans) == 1
    assert read_part_file_lines(out / "hashtag_report") == [
        'Vote,1002,"Vote a,""b"',
        '"a,""b",1000,"Vote a,""b"',
    ]


def test_charts_require_complete_published_reports(spark, corpus, out):
    reports.publish_reports(spark, str(corpus), str(out), ["hashtag_report"])
    with pytest.raises(FileNotFoundError, match="tag_trend"):
        publish_charts(spark, str(out), str(out / "charts"))
    reports.publish_reports(spark, str(corpus), str(out), ["tag_trend"])
    assert main(["charts", str(out), "--output", str(out / "charts")]) == 0
    assert read_part_file_lines(out / "charts" / "cloud_50") == [
        "Vote,1002.0",
        '"a,""b",1000.0',
    ]
    assert read_part_file_lines(out / "charts" / "degree_ranked") == [
        "Vote,2",
        '"a,""b",2',
    ]
    assert read_part_file_lines(out / "charts" / "trend")[:2] == [",0.0", "03-04,0.5"]


def test_repair_normalizes_corpus_and_is_idempotent(spark, tmp_path, out):
    # Synthetic lines that mimic the formats of several exporters.
    lines = [
        '{"Verified": "TRUE", "created_at": "Fri Mar 04 10:00:00 -0130 2024", "text": "a", "TEXT": "b\\n"}',
        '[{"verified": true, "VERIFIED": null, "created_at": "Mon Feb 30 10:00:00 +0000 2024", "text": ""}]',
    ]
    write_lines(
        tmp_path / "in" / "part-00040.json", [*lines, "", "[]", MALFORMED_JSON_LINE]
    )
    write_lines(tmp_path / "in" / "part-00000.json", [])
    expected = [(40, at("2024-03-04 11:30"), "b\n", True), (40, None, "", None)]
    for source_dir, expected_malformed in (
        (tmp_path / "in", [MALFORMED_JSON_LINE]),
        (out / "corpus", []),
    ):
        repaired_df = repair_corpus(spark, str(source_dir), str(out))
        assert_rows_equal(
            repaired_df.select("shard", "created_at", "text", "verified"), expected
        )
        assert read_part_file_lines(out / "malformed_lines") == expected_malformed
    assert sorted(shard.name for shard in (out / "corpus").glob("part-*")) == [
        "part-00000.json",
        "part-00040.json",
    ]


def test_publish_resumes_after_failed_run(spark, corpus, out):
    with pytest.raises(AnalysisException):
        reports.publish_reports(spark, str(corpus), str(out), shard_count=3)
    write_lines(out / "tag_trend" / "part-00000.csv", ["half,written"])
    assert reports.publish_reports(spark, str(corpus), str(out), shard_count=2) == [
        "follower_growth",
        "tag_trend",
    ]
    assert reports.publish_reports(spark, str(corpus), str(out), shard_count=2) == []
    assert read_part_file_lines(out / "follower_growth") == ["ann,7,1"]
    expected_trend = [
        ",0.0",
        "2024-03-04T00:00:00.000Z,0.5",
        "2024-03-06T00:00:00.000Z,0.6666666666666666",
    ]
    assert read_part_file_lines(out / "tag_trend") == expected_trend


def test_exported_posts_are_valid_report_input(spark, out):
    posts_df = make_posts_df(
        spark,
        [post("#x", name, "2024-03-04", country_code="BR") for name in ("ann", "bob")],
    )
    for _ in range(2):
        assert (
            exports.export_matching_posts(posts_df, str(out), "#x", "BR").count() == 2
        )
    trend_df = reports.run_tag_trend(
        spark, [str(out / exports.MATCHING_POSTS)], str(out), "#x", "BR"
    )
    assert_rows_equal(trend_df, [(date(2024, 3, 4), 2.0)])


def test_quarantine_records_shard_line_number_and_reason(spark, out):
    # Synthetic lines that are deliberately invalid.
    reason_by_line = {
        MALFORMED_JSON_LINE: "malformed",
        '{"created_at": "", "followers_count": "3K"}': "bad_time,bad_followers",
    }
    lines_df = spark.createDataFrame(
        [
            (line_no, 4, line)
            for line_no, line in enumerate([*reason_by_line, "", "{}"])
        ],
        LINE_SCHEMA,
    )
    exports.validate_lines(lines_df, str(out))
    expected = [
        (4, line_no, reason, line)
        for line_no, (line, reason) in enumerate(reason_by_line.items())
    ]
    assert_rows_equal(spark.read.parquet(str(out / exports.QUARANTINE)), expected)


def test_failed_rerun_preserves_previous_output(spark, out):
    posts_df = make_posts_df_from_texts(spark, ["#a"])
    exports.export_tag_usage(posts_df, str(out))
    with pytest.raises(Exception, match="made-up failure"):
        exports.export_tag_usage(
            posts_df.repartition(1).withColumn(
                "text", F.raise_error("made-up failure")
            ),
            str(out),
        )
    assert read_part_file_lines(out / exports.TAG_USAGE) == ["a,1,1,1,1"]


ARCHIVE_POSTS = [
    post("copy", time="2024-03-01", post_id=1),
    post("copy", time="2024-03-01", post_id=1),
    post("old", time="2024-03-02", post_id=2),
    post("old, undated", post_id=2),
]
FEED_POSTS = [
    post("moved", time="2024-03-03", post_id=2, delivery=1),
    post("new", time="2024-03-04", post_id=3, delivery=1, arrival_no=99),
    post("newer", time="2024-03-04", post_id=3, delivery=2),
    post(None, post_id=3, delivery=2),
]
EXPECTED_MERGED_ROWS = [
    (1, "copy", "kept"),
    (1, "copy", "kept"),
    (2, "moved", "updated"),
    (3, None, "inserted"),
]


@pytest.fixture
def archive(spark, out):
    loaded_archive = Archive(spark, str(out))
    loaded_archive.load(make_posts_df(spark, ARCHIVE_POSTS))
    return loaded_archive


@pytest.mark.parametrize("batches", [[[1], [2], [1, 2]], [[2], [1]]])
def test_merge_is_idempotent_and_independent_of_batching(spark, archive, batches):
    unaffected_files = {
        file for file in archive.read().inputFiles() if "2024-03-01" in file
    }
    feed_df = make_feed_df(spark, FEED_POSTS)
    for deliveries in batches:
        archive.merge(feed_df.filter(feed_df.delivery.isin(deliveries)))
    assert_rows_equal(
        archive.read().select("post_id", "text", "origin"), EXPECTED_MERGED_ROWS
    )
    assert unaffected_files and unaffected_files <= set(archive.read().inputFiles())


def test_merge_crash_before_commit_leaves_archive_unchanged(spark, archive):
    original_rows = collect_rows(archive.read())
    with crash_before_commit(), pytest.raises(InterruptedError):
        archive.merge(make_feed_df(spark, FEED_POSTS))
    assert_rows_equal(archive.read(), original_rows)


def test_refresh_backfills_related_tags_for_newly_popular_tag(spark, out):
    job = IncrementalTagReport(spark, str(out), min_count=2)
    version = job.load_archive(make_posts_df_from_texts(spark, ["#a #b", "#b #c"]))
    feed_df = make_feed_df(spark, [post("#a!", delivery=1)])
    assert [job.apply_deliveries(feed_df), job.apply_deliveries(feed_df)] == [[1], []]
    assert_rows_equal(
        job.changes_since(version), [("a", 2, "a b", None, 2), ("b", 2, "a b", 2, 1)]
    )


def test_refresh_rejects_store_built_with_different_settings(spark, out):
    IncrementalTagTrend(spark, str(out), country="US").load_archive(
        make_posts_df_from_texts(spark, [])
    )
    with pytest.raises(ValueError, match="BR"):
        IncrementalTagTrend(spark, str(out), country="BR").apply_deliveries(
            make_feed_df(spark, FEED_POSTS)
        )


def test_late_arriving_post_updates_baseline_and_is_counted_once_after_retry(
    spark, out
):
    job = IncrementalAccountGains(spark, str(out))
    version = job.load_archive(
        make_posts_df(
            spark, [post(time="2024-03-05", verified=True, followers_count=50)]
        )
    )
    feed_df = make_feed_df(
        spark, [post(time="2024-03-01", verified=True, followers_count=20, delivery=1)]
    )
    with crash_before_commit(), pytest.raises(InterruptedError):
        job.apply_deliveries(feed_df)
    job.apply_deliveries(feed_df)
    assert_rows_equal(job.changes_since(version), [("ann", 2, 20, 50, 30, 0)])
