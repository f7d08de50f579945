"""Tests for readers, writers, scratch tables and the versioned store."""

import json
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tagtide.operators.trends import with_rolling_average
from tagtide.sources import csv_reports, json_lines
from tagtide.sources.filesystem import Location
from tagtide.sources.outputs import Output
from tagtide.sources.replay import unpack_shards
from tagtide.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from tagtide.sources.store import VersionedStore
from tagtide.sources.tables import LINE_SCHEMA, load_posts
from tests.builders import (
    at,
    read_part_file_lines,
    post,
    make_posts_df,
    settings,
    write_lines,
)
from tests.comparison import assert_rows_equal, collect_rows

# Synthetic, deliberately corrupted input. Each line maps to its expected posts as (text, verified, followers_count).
DIRTY_LINES = {
    '{"text": "#a", "verified": true, "followers_count": 5}': [("#a", True, 5)],
    '{"text": "#b", "verified": "TRUE", "followers_count": "6"}': [("#b", True, 6)],
    '{"text": "#c", "created_at": "soon", "followers_count": "many"}': [
        ("#c", None, None)
    ],
    '{"text": "#d", "Verified": true}': [("#d", None, None)],
    '{"x": 1}': [(None, None, None)],
    '{"text": 5}': [("5", None, None)],
    '[{"text": "#e"}, {"text": "#f"}]': [("#e", None, None), ("#f", None, None)],
    '{"text": "#g"} junk': [("#g", None, None)],
    '{"text": "#old", "text": " #new "}': [(" #new ", None, None)],
    '{"quoted": {"text": "#inner"}}': [(None, None, None)],
    "[]": [],
    " \t": [],
}
MALFORMED_LINES = [
    '{"text": "#cut", "verified":',
    "42",
    "null",
    "oops",
    "{'text': '#h'}",
    '[{"text": "#i"}, null]',
]
EXPECTED_DIRTY_POSTS = [row for posts in DIRTY_LINES.values() for row in posts]

EDGE_CASE_TAGS = [
    "\N{ZERO WIDTH NO-BREAK SPACE}a",
    "a,#b",
    'a"b',
    '"',
    "a\\",
    '\\"',
    "#a",
    "日本",
    "null",
    "007",
    "\x0ba\xa0",
]


def select_main_fields(posts):
    return posts.select("text", "verified", "followers_count")


def test_malformed_lines_are_dropped_or_kept_as_nulls(spark, tmp_path):
    path = write_lines(tmp_path / "dirty.json", [*DIRTY_LINES, *MALFORMED_LINES])
    assert_rows_equal(
        select_main_fields(json_lines.read_posts(spark, path)), EXPECTED_DIRTY_POSTS
    )
    assert json_lines.read_posts(spark, path).count() == len(EXPECTED_DIRTY_POSTS)
    all_posts = json_lines.read_posts(spark, path, keep_malformed=True)
    assert_rows_equal(
        select_main_fields(all_posts),
        EXPECTED_DIRTY_POSTS + [(None, None, None)] * len(MALFORMED_LINES),
    )


def test_parse_line_matches_file_reader(spark):
    lines = spark.createDataFrame(
        [(line,) for line in [*DIRTY_LINES, *MALFORMED_LINES]], "line string"
    )
    parsed = lines.select(F.inline(json_lines.parse_line("line")))
    assert_rows_equal(
        parsed.select("text"), [(text,) for text, _, _ in EXPECTED_DIRTY_POSTS]
    )


@pytest.mark.parametrize(
    "needle", ["#Vote", "#", "#old", "5", "a/b", 'say "é"', "back\\slash\t", "😷", ""]
)
def test_prefiltered_read_matches_full_scan(spark, tmp_path, needle):
    # Synthetic input: search terms appear verbatim, JSON-escaped, after a byte order mark and next to invalid UTF-8.
    lines = ['\N{ZERO WIDTH NO-BREAK SPACE}{"text": "#Vote 😷"}']
    for text in ["#Vote", "a/b", 'say "é"', "back\\slash\t", "😷"]:
        code_units = text.encode("utf-16-be").hex(" ", 2).upper().split()
        lines.append('{"text": "' + "".join(f"\\u{unit}" for unit in code_units) + '"}')
        lines += [
            json.dumps({"text": text}).replace("/", r"\/"),
            json.dumps({"text": text}, ensure_ascii=False),
        ]
    path = tmp_path / "a.json"
    path.write_bytes(
        "\n".join([*DIRTY_LINES, *MALFORMED_LINES, *lines]).encode()
        + b'\n{"text": "#Vote \xff"}\n'
    )
    contains_needle = F.col("text").contains(needle)
    expected = collect_rows(
        json_lines.read_posts(spark, str(path)).filter(contains_needle)
    )
    assert bool(expected) == (needle != "#old")
    assert_rows_equal(
        json_lines.read_prefiltered_posts(spark, str(path), needle).filter(
            contains_needle
        ),
        expected,
    )


def test_prefilter_parses_only_lines_containing_all_terms(spark, tmp_path):
    posts = [
        {"text": text, "country_code": code}
        for text in ("#Vote", "#Other\né")
        for code in ("US", "DE")
    ]
    matches = json_lines.read_prefiltered_posts(
        spark, write_lines(tmp_path / "a.json", posts), "#Vote", "US"
    )
    assert_rows_equal(matches.select("text", "country_code"), [("#Vote", "US")])


def test_verified_key_is_configurable(spark, tmp_path):
    path = write_lines(tmp_path / "a.json", [{"Verified": True, "verified": False}])
    assert_rows_equal(
        json_lines.read_posts(spark, path, verified_key="Verified").select("verified"),
        [(True,)],
    )


def test_read_shards_reads_first_n_shards_and_adds_shard_column(spark, tmp_path):
    for shard in range(3):
        write_lines(
            tmp_path / f"2024 a+b-{shard:05d}-x{shard}.json",
            [{"text": f"#{shard}", "likes": shard}],
        )
    shards = json_lines.read_shards(
        spark, str(tmp_path / "2024 a+b-"), "-*.json", 2, infer_other_keys=True
    )
    assert_rows_equal(
        shards.select("shard", "text", "likes"), [(0, "#0", 0), (1, "#1", 1)]
    )


def test_posts_round_trip_through_json_lines(spark, tmp_path):
    rows = [
        post(
            'a\r\n"b"\N{LINE SEPARATOR}😷',
            "",
            "2024-03-04 10:00:00.000001",
            verified=False,
        ),
        post(None, None),
    ]
    posts = make_posts_df(spark, rows)
    json_lines.write_posts(posts, str(tmp_path / "out"))
    assert_rows_equal(
        json_lines.read_posts_with_ids(spark, str(tmp_path / "out")),
        collect_rows(posts),
    )


def test_naive_parquet_timestamps_are_read_as_utc(spark, tmp_path):
    pq.write_table(
        pa.table({"created_at": [at("2024-03-04 00:30")]}), tmp_path / "posts.parquet"
    )
    assert_rows_equal(
        load_posts(spark, str(tmp_path)).select("created_at"),
        [(at("2024-03-04 00:30"),)],
    )


def test_unpack_shards_preserves_line_order_and_creates_empty_shards(spark):
    lines = spark.createDataFrame(
        [(9, 0, "last"), (1, 0, "first"), (5, 0, ""), (3, 2, "other")], LINE_SCHEMA
    )
    files = sorted(Path(unpack_shards(lines, count=3)).glob("part-*"))
    assert {file.name: file.read_text() for file in files} == {
        "part-00000.json": "first\n\nlast\n",
        "part-00001.json": "",
        "part-00002.json": "other\n",
    }


def test_oversized_shard_is_written_by_multiple_tasks_and_read_as_one_shard(spark):
    line = F.to_json(F.struct(F.col("id").alias("text"))).alias("line")
    lines = spark.range(0, 4000, numPartitions=4).select(
        F.col("id").alias("line_id"), F.lit(1).alias("shard"), line
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        corpus_dir = Path(unpack_shards(lines, count=2))
    assert len(list((corpus_dir / "part-00001.json").glob("part-*"))) == 4
    assert json_lines.read_posts(spark, str(corpus_dir)).count() == 4000
    assert_rows_equal(
        json_lines.read_shards(spark, str(corpus_dir / "part-"), count=2)
        .groupBy("shard")
        .count(),
        [(1, 4000)],
    )


def test_edge_case_tags_and_empty_arrays_round_trip_through_csv(spark, tmp_path):
    rows = [
        (tag, count, EDGE_CASE_TAGS[:count]) for count, tag in enumerate(EDGE_CASE_TAGS)
    ]
    report = spark.createDataFrame(
        rows, "tag string, tag_count bigint, related array<string>"
    )
    csv_reports.write_tag_counts(report, str(tmp_path / "counts"))
    csv_reports.write_tag_report(report, str(tmp_path / "report"))
    assert_rows_equal(
        csv_reports.read_tag_counts(spark, str(tmp_path / "counts")),
        [row[:2] for row in rows],
    )
    assert_rows_equal(
        csv_reports.read_tag_report(spark, str(tmp_path / "report")), rows
    )


def test_ordered_csv_preserves_order_nulls_and_line_breaks(spark, tmp_path):
    rows = [
        (rank, name, 0)
        for rank, name in enumerate(
            ["z", "", None, "a ", "two\nlines", "cr\r\nlf"], start=1
        )
    ]
    reversed_df = spark.createDataFrame(rows[::-1], "rank int, name string, flag int")
    csv_reports.write_ordered_csv(
        reversed_df, str(tmp_path / "out"), "rank", ["name", "flag"]
    )
    assert len(list((tmp_path / "out").glob("part-*"))) == 1
    assert_rows_equal(
        csv_reports.read_ordered_csv(
            spark, str(tmp_path / "out"), "name string, flag int"
        ),
        rows,
    )


def test_reading_incomplete_csv_output_raises(spark, tmp_path):
    write_lines(tmp_path / "counts" / "part-00000.csv", ["a,4"])
    with pytest.raises(FileNotFoundError):
        csv_reports.read_tag_counts(spark, str(tmp_path / "counts"))


def test_trend_csv_has_eight_row_rolling_averages_at_utc_midnight(spark, tmp_path):
    # Daily account counts with one day missing; the expected lines verify the window frame and the output format.
    counts = [
        217,
        146,
        175,
        166,
        154,
        162,
        180,
        161,
        165,
        118,
        108,
        84,
        126,
        69,
        73,
        190,
    ]
    days = [
        date(2020, 3, 29) + timedelta(days=offset)
        for offset in range(17)
        if offset != 15
    ]
    daily_counts = spark.createDataFrame(
        list(zip(days, counts)), "day date, user_count bigint"
    )
    csv_reports.write_trend(with_rolling_average(daily_counts), str(tmp_path / "trend"))
    lines = read_part_file_lines(tmp_path / "trend")
    assert [lines[i] for i in (0, 2, 7, 8, 15)] == [
        "2020-03-29T00:00:00.000Z,217.0",
        "2020-03-31T00:00:00.000Z,179.33333333333334",
        "2020-04-05T00:00:00.000Z,170.125",
        "2020-04-06T00:00:00.000Z,163.625",
        "2020-04-14T00:00:00.000Z,116.625",
    ]


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_dir = Path(create_scratch_folder(spark))
    with scratch_scope():
        inner_dir = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        ).parent
        assert inner_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.exists() and not inner_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_failed_update_is_not_committed_and_old_versions_remain_readable(
    spark, tmp_path
):
    store = VersionedStore(spark, str(tmp_path))
    with store.update("first") as update:
        update.append("numbers", spark.range(1))
    with pytest.raises(InterruptedError), store.update("second") as update:
        update.replace("numbers", spark.range(5))
        raise InterruptedError
    assert store.snapshot().applied == {"first"}
    with store.update("third") as update:
        update.append("numbers", spark.range(7, 8))
    assert_rows_equal(store.read("numbers"), [(0,), (7,)])
    assert_rows_equal(store.snapshot(1).read("numbers"), [(0,)])


def test_superseded_folders_exclude_those_referenced_by_retained_versions(
    spark, tmp_path
):
    store = VersionedStore(spark, str(tmp_path))
    for i in range(3):
        with store.update() as update:
            update.append("log", spark.range(1))
            update.replace("latest", spark.range(i, i + 1))
    assert_rows_equal(
        spark.read.parquet(*store.superseded_folders(keep_versions=2)), [(0,)]
    )


def test_concurrent_update_fails_on_commit_conflict(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.update("slow"), store.update("fast"):
        pass
    assert store.snapshot().applied == {"fast"}


def test_reading_missing_table_raises_unless_schema_is_given(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    assert store.read("numbers", "id bigint").dtypes == [("id", "bigint")]
    with pytest.raises(FileNotFoundError):
        store.read("numbers")


def test_existing_output_is_preserved_when_moving_replacement_fails(spark, tmp_path):
    output = Output(spark, str(tmp_path), "numbers")
    original_move_to = Location.move_to
    with output.replacing() as path:
        spark.range(1).write.csv(path)

    def fail_on_draft_move(source, target):
        if "_drafts" in str(source):
            raise OSError("no room")
        original_move_to(source, target)

    with mock.patch.object(Location, "move_to", fail_on_draft_move), pytest.raises(
        OSError
    ), output.replacing() as path:
        spark.range(5, 6).write.csv(path)
    assert (
        read_part_file_lines(tmp_path / "numbers") == ["0"]
        and output.is_finished()
        and output.earlier_paths() == []
    )
