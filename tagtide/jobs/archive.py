"""The stored post archive, with upserts for edited and re-collected posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.dates import utc_day
from tagtide.functions.posts import all_not_null
from tagtide.jobs.incremental import ARCHIVE_LABEL
from tagtide.operators.lookup import Lookup
from tagtide.sources.scratch import materialize, materialize_with_count, scratch_scope
from tagtide.sources.store import VersionedStore, cluster_by_day
from tagtide.sources.tables import POST_FIELDS

_TABLE = "posts"


class Archive:
    """Posts partitioned by day. A merge rewrites only the files containing replaced posts and commits atomically.

    Each row records its source message, so a stale or replayed delivery never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = VersionedStore(spark, root)

    def load(self, posts: DataFrame) -> None:
        """Load the initial posts, including duplicates. Does nothing if they were already loaded."""
        if ARCHIVE_LABEL in self.store.snapshot().applied:
            return
        rows = posts.select(
            "post_id",
            *POST_FIELDS,
            F.lit("kept").alias("origin"),
            F.lit(None).cast("int").alias("delivery"),
            F.lit(None).cast("long").alias("arrival_no"),
        )
        with self.store.update(ARCHIVE_LABEL) as update:
            update.append(_TABLE, rows, by_day=utc_day("created_at"))

    def read(self) -> DataFrame:
        """Return the posts with their ``origin``: ``kept`` (from the initial load), ``updated`` or ``inserted``."""
        return self.store.read(_TABLE).select("post_id", *POST_FIELDS, "origin")

    @scratch_scope()
    def merge(self, feed: DataFrame) -> None:
        """Upsert the latest message for each post id, replacing all stored rows with that id."""
        changes, num_changes = materialize_with_count(self._changes(feed))
        if not num_changes:
            return
        day = utc_day("created_at")
        # Safe to collect: bounded by the table's file listing, which Spark loads on the driver for any scan.
        affected_files = [
            file
            for (file,) in changes.select(F.explode("old_files")).distinct().collect()
        ]
        replaced_ids = Lookup.measure(
            changes.filter(all_not_null("old_files")).select("post_id", "rows"),
            "post_id",
            "rows",
        )
        with self.store.update() as update:
            unchanged_rows = replaced_ids.discard(
                update.take_out(_TABLE, affected_files)
            )
            if not replaced_ids.fits_broadcast:
                # Only a broadcast join preserves the input's clustering by day.
                unchanged_rows = cluster_by_day(unchanged_rows, day)
            rows = unchanged_rows.unionByName(
                cluster_by_day(changes.drop("old_files", "rows"), day)
            )
            update.append(_TABLE, rows, by_day=day, clustered=True)

    def _changes(self, feed: DataFrame) -> DataFrame:
        """Return each post's latest message if not already applied or superseded, with its stored row count and files."""
        version = F.struct("delivery", "arrival_no")
        latest = F.max_by(F.struct("delivery", "arrival_no", *POST_FIELDS), version)
        latest_messages = materialize(
            feed.groupBy("post_id")
            .agg(latest.alias("message"))
            .select("post_id", "message.*")
        )
        existing = (
            Lookup.measure(latest_messages.select("post_id"), "post_id")
            .fetch(self.store.snapshot().read_with_files(_TABLE))
            .groupBy("post_id")
            .agg(
                F.collect_set("file").alias("old_files"),
                F.count("*").alias("rows"),
                F.max(version).alias("stored_message"),
                F.bool_or(F.col("origin") != "inserted").alias("archived"),
            )
        )
        return (
            latest_messages.join(existing, "post_id", "left")
            .filter(
                F.col("stored_message").isNull() | (version > F.col("stored_message"))
            )
            .withColumn(
                "origin", F.when(F.col("archived"), "updated").otherwise("inserted")
            )
            .drop("stored_message", "archived")
        )
