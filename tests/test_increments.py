"""Tests that incremental writes are proportional to batch size and jobs can restart from the store directory alone."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tagtide.jobs.archive import Archive
from tagtide.jobs.refresh import IncrementalAccountGains, IncrementalTagReport
from tagtide.operators.hashtags import merge_counts
from tagtide.sources.store import VersionedStore
from tagtide.streaming import monitors
from tests.builders import (
    make_feed_df,
    post,
    make_posts_df,
    settings,
    make_posts_df_from_texts,
)
from tests.comparison import assert_rows_equal


def make_posts(count, delivery=0):
    common_fields = {
        "time": "2024-03-04",
        "verified": True,
        "followers_count": 1,
        "delivery": delivery,
    }
    return [
        post(f"#hub #t{i} #t{i} #r{i}", f"u{i}", **common_fields) for i in range(count)
    ]


def count_rows_per_file(directory):
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("*.parquet")
    }


@pytest.mark.parametrize(
    ("job_class", "options"),
    [
        (IncrementalTagReport, {"min_count": 2}),
        (IncrementalAccountGains, {}),
        (monitors.PopularityAlerts, {}),
        (monitors.PostDeduplicator, {}),
        (monitors.PostingSessions, {}),
    ],
)
def test_small_delivery_writes_few_rows_to_large_store(
    spark, tmp_path, job_class, options
):
    job = job_class(spark, str(tmp_path), **options)
    job.apply_deliveries(make_feed_df(spark, make_posts(3000)))
    existing_files = count_rows_per_file(tmp_path)
    job.apply_deliveries(make_feed_df(spark, make_posts(2, delivery=1)))
    assert (
        sum(
            num_rows
            for file, num_rows in count_rows_per_file(tmp_path).items()
            if file not in existing_files
        )
        <= 20
    )
    assert job.store.superseded_folders() == []


def test_merge_rewrites_only_file_containing_updated_post(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        archive.load(make_posts_df(spark, make_posts(1000)))
    existing_files = count_rows_per_file(tmp_path)
    archive.merge(
        make_feed_df(
            spark,
            [
                post(time="2024-03-04", post_id=post_id, delivery=1)
                for post_id in (7, 5000)
            ],
        )
    )
    assert (
        sum(
            num_rows
            for file, num_rows in count_rows_per_file(tmp_path).items()
            if file not in existing_files
        )
        == 101
    )
    assert_rows_equal(
        archive.read().groupBy("origin").count(),
        [("kept", 999), ("updated", 1), ("inserted", 1)],
    )
    (superseded_path,) = archive.store.superseded_folders()
    assert Path(superseded_path) in existing_files


def test_small_batches_are_compacted_without_rewriting_large_table(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    for batch_size in [50_000] + [1] * 7:
        with store.update() as update:
            counts_df = spark.range(0, batch_size, numPartitions=1).select(
                F.col("id").alias("tag"), F.lit(1).cast("long")
            )
            update.accumulate(
                "counts", counts_df.toDF("tag", "tag_count"), merge_counts
            )
    files = store.read("counts").inputFiles()
    assert len(files) == 3 and set(store.snapshot(1).read("counts").inputFiles()) < set(
        files
    )
    assert_rows_equal(
        merge_counts(store.read("counts")).filter("tag < 2"), [(0, 8), (1, 1)]
    )


def test_newly_popular_tag_includes_cooccurrences_from_large_baskets(
    spark, no_broadcast, tmp_path
):
    job = IncrementalTagReport(spark, str(tmp_path), min_count=2)
    job.load_archive(
        make_posts_df_from_texts(spark, [" ".join(f"#t{i}" for i in range(40)), "#t1"])
    )
    job.apply_deliveries(make_feed_df(spark, [post("#t2! #new #new", delivery=1)]))
    assert_rows_equal(
        job.report(),
        [("t1", 2, ["t1", "t2"]), ("t2", 2, ["t1", "t2"]), ("new", 2, ["new"])],
    )


def test_restart_reuses_archive_version_and_rejects_new_rows_in_applied_delivery(
    spark, tmp_path
):
    def make_observation(day, followers_count, delivery=None):
        return post(
            time=f"2024-03-0{day}",
            verified=True,
            followers_count=followers_count,
            delivery=delivery,
        )

    posts_df = make_posts_df(spark, [make_observation(1, 10), make_observation(2, 13)])
    messages = [
        make_observation(3, 20, 1),
        make_observation(4, 50, 2),
        make_observation(5, 90, 2),
    ]
    for num_messages in (1, 2):
        job = IncrementalAccountGains(spark, str(tmp_path))
        assert job.load_archive(posts_df) == 1
        job.apply_deliveries(make_feed_df(spark, messages[:num_messages]))
    with pytest.raises(ValueError, match="delivery 2"):
        job.apply_deliveries(make_feed_df(spark, messages))
    assert_rows_equal(
        job.changes_since(job.archive_version()), [("ann", 4, 10, 50, 40, 3)]
    )
