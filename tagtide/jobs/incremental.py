"""Base class for incremental jobs that apply each batch of posts to stored results exactly once."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.sources.store import Snapshot, VersionedStore, StoreTransaction

ARCHIVE_LABEL = "archive"

_ARCHIVE_VERSION = "archive version"
_STREAM = "stream"


class IncrementalJob(ABC):
    """Maintain tables in a ``VersionedStore`` incrementally. Subclasses define how a batch updates them.

    ``settings`` are the parameters that the stored tables depend on. A store built with different
    settings is rejected, because updating it would produce results that are wrong for both configurations.
    """

    # Columns required by ``fold``. Spark can't apply column pruning to a micro-batch automatically.
    columns: tuple[str, ...] = ("*",)

    def __init__(self, spark: SparkSession, root: str, **settings: object) -> None:
        self.spark = spark
        self.root = root
        self.store = VersionedStore(spark, root)
        self._settings_label = f"settings {sorted(settings.items())}"

    @abstractmethod
    def fold(self, txn: StoreTransaction, posts: DataFrame) -> None:
        """Apply a batch of posts to the stored tables within the given transaction."""

    def load_archive(self, posts: DataFrame) -> int:
        """Run the initial load unless it was already applied, and return the ``archive_version``."""
        if ARCHIVE_LABEL not in self._latest().applied:
            self._commit(
                posts, [ARCHIVE_LABEL], {_ARCHIVE_VERSION: self.store.version() + 1}
            )
        return self.archive_version()

    def archive_version(self) -> int:
        """Return the store version created by the archive load, or 0 (the empty store) if none was loaded."""
        return self._latest().facts.get(_ARCHIVE_VERSION, 0)

    def apply_deliveries(self, feed: DataFrame) -> list[int]:
        """Apply a feed's new deliveries in a single commit and return their IDs. Each must be complete.

        A replayed delivery with a different message count is rejected, since one of the two copies was incomplete.
        """
        metadata = self._latest().facts
        pending_counts = {}
        for delivery_id, count in sorted(feed.groupBy("delivery").count().collect()):
            if (applied_count := metadata.get(f"delivery {delivery_id}")) is None:
                pending_counts[delivery_id] = count
            elif applied_count != count:
                raise ValueError(
                    f"delivery {delivery_id} was applied with {applied_count} messages, but now has {count}"
                )
        if pending_counts:
            counts_by_label = {
                f"delivery {delivery_id}": count
                for delivery_id, count in pending_counts.items()
            }
            self._commit(
                feed.filter(F.col("delivery").isin(*pending_counts)),
                list(counts_by_label),
                counts_by_label,
            )
        return list(pending_counts)

    def apply_micro_batch(
        self, posts: DataFrame, stream_id: str, batch_id: int
    ) -> None:
        """Apply a micro-batch idempotently. Other streams are rejected, as batch IDs are only unique per stream."""
        snapshot = self._latest()
        label = f"micro-batch {batch_id}"
        if snapshot.facts.get(_STREAM, stream_id) != stream_id:
            raise ValueError(f"{self.root} was fed by a stream with another checkpoint")
        if label not in snapshot.applied:
            self._commit(posts, [label], {_STREAM: stream_id})
        else:
            # Spark only commits streaming aggregation state when the batch is consumed.
            posts.write.format("noop").mode("append").save()

    def _latest(self) -> Snapshot:
        snapshot = self.store.snapshot()
        if snapshot.applied and self._settings_label not in snapshot.applied:
            raise ValueError(f"{self.root} was not built with {self._settings_label}")
        return snapshot

    def _commit(
        self, posts: DataFrame, labels: list[str], metadata: dict[str, object]
    ) -> None:
        with self.store.update(self._settings_label, *labels) as txn:
            txn.facts.update(metadata)
            self.fold(txn, posts)
