"""Stateful jobs to run with ``start_incremental_query``.

State is kept in tables rather than in per-key stateful functions, which would route every message for a
hot tag or account through a single task. Results are the same whether a micro-batch contains one delivery
or several. Each batch looks up state only for its own keys and appends the changes.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.functions.dates import add_seconds, utc_hour
from tagtide.functions.posts import all_not_null
from tagtide.jobs.incremental import IncrementalJob
from tagtide.operators.coverage import (
    is_late,
    get_max_time_per_delivery,
    with_prior_max_time,
)
from tagtide.operators.hashtags import merge_counts, explode_tag_uses
from tagtide.operators.lookup import Lookup
from tagtide.operators.sessions import (
    SESSION_GAP_SECONDS,
    build_session_events,
    sessionize,
)
from tagtide.sources.scratch import materialize
from tagtide.sources.store import StoreTransaction
from tagtide.sources.tables import FEED_SCHEMA, POST_FIELDS, POST_SCHEMA


class PopularityAlerts(IncrementalJob):
    """Emits one alert per tag, for the delivery in which its running count reaches the threshold."""

    columns = ("delivery", "text")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_count: int = defaults.POPULAR_MIN_COUNT,
    ) -> None:
        super().__init__(spark, root, min_count=min_count)
        self._min_count = min_count

    def alerts(self) -> DataFrame:
        """Return all alerts, with the tag's count before and after the triggering delivery."""
        return self.store.read(
            "alerts",
            "tag string, delivery int, tag_count bigint, previous_count bigint",
        )

    def fold(self, txn: StoreTransaction, batch_df: DataFrame) -> None:
        delivery_counts_df = materialize(
            explode_tag_uses(batch_df, "delivery")
            .groupBy("tag", "delivery")
            .agg(F.count("*").alias("added"))
        )
        batch_counts_df = merge_counts(
            delivery_counts_df.select("tag", F.col("added").alias("tag_count"))
        )
        stored_counts_df = txn.read("counts", batch_counts_df.schema)
        tag_lookup = Lookup.measure(
            txn.accumulate("counts", batch_counts_df, merge_counts), "tag"
        )
        # Prior counts get a null delivery in the union, so they sort first and seed the running total.
        prior_counts_df = tag_lookup.fetch(stored_counts_df).withColumnRenamed(
            "tag_count", "added"
        )
        running_total = F.sum("added").over(
            Window.partitionBy("tag").orderBy("delivery")
        )
        running_counts_df = delivery_counts_df.unionByName(
            prior_counts_df, allowMissingColumns=True
        ).withColumn("tag_count", running_total)
        previous_count = F.col("tag_count") - F.col("added")
        crossed_threshold = (
            all_not_null("delivery")
            & (previous_count < self._min_count)
            & (F.col("tag_count") >= self._min_count)
        )
        alerts_df = running_counts_df.filter(crossed_threshold).select(
            "tag", "delivery", "tag_count", previous_count.alias("previous_count")
        )
        txn.append("alerts", alerts_df)


class PostDeduplicator(IncrementalJob):
    """Deduplicates messages by post ID, keeping the first and dropping duplicates however late they arrive."""

    _SCHEMA = f"post_id bigint, arrival_no bigint, delivery int, {POST_SCHEMA}"

    def posts(self) -> DataFrame:
        """Return the deduplicated posts."""
        return self.store.read("posts", self._SCHEMA)

    def fold(self, txn: StoreTransaction, batch_df: DataFrame) -> None:
        first_message = F.min_by(
            F.struct("arrival_no", "delivery", *POST_FIELDS),
            F.struct("delivery", "arrival_no"),
        )
        deduplicated_df = materialize(
            batch_df.groupBy("post_id")
            .agg(first_message.alias("message"))
            .select("post_id", "message.*")
        )
        if txn.has("posts"):
            id_lookup = Lookup.measure(deduplicated_df.select("post_id"), "post_id")
            deduplicated_df = id_lookup.with_table(
                id_lookup.fetch(txn.read("posts"))
            ).discard(deduplicated_df)
        txn.append("posts", deduplicated_df.sortWithinPartitions("post_id"))


class HourlyCounts(IncrementalJob):
    """Counts messages per hourly window and routes late messages to a separate table.

    A message is late if its window ended at least ``lateness_hours`` before the maximum event time of all
    previous deliveries. A Spark watermark would also close windows, but would silently drop late messages.
    """

    _HOURS_SCHEMA = "hour_start timestamp, on_time_posts bigint, late_posts bigint"

    def __init__(self, spark: SparkSession, root: str, lateness_hours: int = 6) -> None:
        super().__init__(spark, root, lateness_hours=lateness_hours)
        self._lateness_hours = lateness_hours

    def hours(self) -> DataFrame:
        """Return on-time and late message counts per hour. Messages with a null timestamp count as late."""
        return self.store.read("hours", self._HOURS_SCHEMA)

    def late_messages(self) -> DataFrame:
        """Return the late messages, unmodified."""
        return self.store.read("late_messages", FEED_SCHEMA)

    def fold(self, txn: StoreTransaction, batch_df: DataFrame) -> None:
        batch_max_times_df = get_max_time_per_delivery(batch_df)
        all_max_times_df = txn.read(
            "deliveries", batch_max_times_df.schema
        ).unionByName(batch_max_times_df)
        messages_df = with_prior_max_time(
            batch_df,
            txn.replace("deliveries", get_max_time_per_delivery(all_max_times_df)),
        )
        late_condition = is_late(self._lateness_hours)
        txn.append(
            "late_messages",
            messages_df.filter(late_condition).select(*batch_df.columns),
        )
        increments_df = messages_df.select(
            utc_hour("created_at").alias("hour_start"),
            (~late_condition).cast("long").alias("on_time_posts"),
            late_condition.cast("long").alias("late_posts"),
        )
        combined_df = txn.read("hours", self._HOURS_SCHEMA).unionByName(increments_df)
        sum_exprs = (
            F.sum(col_name).alias(col_name)
            for col_name in ("on_time_posts", "late_posts")
        )
        txn.replace("hours", combined_df.groupBy("hour_start").agg(*sum_exprs))


def _cancel_retracted_sessions(sessions: DataFrame) -> DataFrame:
    """Sum ``sign`` per session and drop those whose retractions (-1) cancel out their inserts (+1)."""
    net_df = sessions.groupBy(*sessions.drop("sign").columns).agg(
        F.sum("sign").cast("int").alias("sign")
    )
    return net_df.filter(F.col("sign") != 0)


class PostingSessions(IncrementalJob):
    """Incrementally sessionizes each account's posts. A late message can extend a session or merge two.

    An account's sessions are recomputed only from the earliest one that the batch can affect onwards.
    The outdated rows are retracted by appending them again with a negative sign.
    """

    columns = ("screen_name", "created_at", "post_id")
    _SCHEMA = "screen_name string, started_at timestamp, ended_at timestamp, message_count bigint, post_count bigint"

    def __init__(
        self, spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS
    ) -> None:
        super().__init__(spark, root, gap_seconds=gap_seconds)
        self._gap_seconds = gap_seconds

    def sessions(self) -> DataFrame:
        """Return the current sessions, with retractions applied."""
        return _cancel_retracted_sessions(
            self.store.read("sessions", f"{self._SCHEMA}, sign int")
        ).drop("sign")

    def fold(self, txn: StoreTransaction, batch_df: DataFrame) -> None:
        new_events_df = txn.append("events", build_session_events(batch_df))
        if not txn.has("sessions"):
            txn.append("sessions", self._entered(new_events_df))
            return
        account_lookup = Lookup.store(
            new_events_df.select("screen_name").distinct(), "screen_name"
        )
        min_event_time = new_events_df.agg(F.min("created_at")).scalar()
        candidate_sessions_df = txn.read("sessions").filter(
            add_seconds("ended_at", self._gap_seconds) >= min_event_time
        )
        sessions_df = materialize(
            _cancel_retracted_sessions(account_lookup.fetch(candidate_sessions_df))
        )
        recompute_lookup = self._reopened(sessions_df, new_events_df)
        min_recompute_time = F.timestamp_micros(
            F.lit(
                recompute_lookup.table.agg(F.unix_micros(F.min("since"))).first()[0]
            ).cast("long")
        )
        recent_events_df = txn.read("events").filter(
            F.col("created_at") >= min_recompute_time
        )
        affected_events_df = recompute_lookup.attach(recent_events_df, "since").filter(
            F.col("created_at") >= F.col("since")
        )
        retracted_df = (
            recompute_lookup.attach(sessions_df, "since")
            .filter(F.col("started_at") >= F.col("since"))
            .drop("since")
        )
        txn.accumulate(
            "sessions",
            self._entered(affected_events_df).unionByName(
                retracted_df.withColumn("sign", F.lit(-1))
            ),
            _cancel_retracted_sessions,
        )

    def _entered(self, events_df: DataFrame) -> DataFrame:
        return sessionize(events_df, self._gap_seconds).withColumn("sign", F.lit(1))

    def _reopened(self, sessions: DataFrame, new_events_df: DataFrame) -> Lookup:
        """Build a lookup of the time (``since``) from which each batch account's sessions must be recomputed."""
        batch_stats_df = new_events_df.groupBy("screen_name").agg(
            F.min("created_at").alias("earliest"), F.count("*").alias("new_events")
        )
        is_affected = add_seconds("ended_at", self._gap_seconds) >= F.col("earliest")
        accounts_df = (
            batch_stats_df.join(sessions, "screen_name", "left")
            .groupBy("screen_name")
            .agg(
                F.min(
                    F.least("earliest", F.when(is_affected, F.col("started_at")))
                ).alias("since"),
                (F.max("new_events") + F.coalesce(F.sum("post_count"), F.lit(0))).alias(
                    "events"
                ),
            )
        )
        return Lookup.store(accounts_df, "screen_name", "events")
