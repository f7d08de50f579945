"""Incremental versions of the three reports, which ingest new posts without reprocessing old ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.functions.posts import post_day, all_not_null
from tagtide.jobs.incremental import IncrementalJob
from tagtide.operators import growth, related, trends
from tagtide.operators.baskets import (
    count_basket_tags,
    is_long_basket,
    deduplicate_basket_tags,
)
from tagtide.operators.hashtags import (
    filter_popular_tags,
    merge_counts,
    build_tag_lookup,
)
from tagtide.operators.lookup import Lookup
from tagtide.sources.scratch import materialize
from tagtide.sources.store import StoreTransaction

_REPORT_SCHEMA = "tag string, tag_count bigint, related array<string>"
# Sentinel key (real tags are never empty). Long baskets are stored once under it instead of once per tag.
_ANY_TAG = ""


def _merge_reports(parts: DataFrame) -> DataFrame:
    pairs = parts.select("tag", "tag_count", F.explode_outer("related").alias("other"))
    related_tags = F.sort_array(F.collect_set("other")).alias("related")
    return pairs.groupBy("tag").agg(F.max("tag_count").alias("tag_count"), related_tags)


class IncrementalTagReport(IncrementalJob):
    """Maintain the full hashtag report. Each batch appends its own counts and related tags, which are merged on read.

    When a tag becomes popular, its earlier co-occurrences must be backfilled. Each basket is therefore indexed
    by each of its tags that is not yet popular, sorted by tag, so a backfill rereads only that tag's baskets.
    """

    columns = ("text",)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_count: int = defaults.POPULAR_MIN_COUNT,
    ) -> None:
        super().__init__(spark, root, min_count=min_count)
        self._min_count = min_count

    def report(self, version: int | None = None) -> DataFrame:
        """Return the report as of the given store version (default: latest)."""
        merged = _merge_reports(
            self.store.snapshot(version).read("report", _REPORT_SCHEMA)
        )
        return merged.filter(F.array_size("related") > 0)

    def changes_since(self, version: int) -> DataFrame:
        """Return the current report with the changes since ``version``."""
        return related.compare_reports(self.report(version), self.report())

    def fold(self, txn: StoreTransaction, posts: DataFrame) -> None:
        baskets = materialize(related.build_report_baskets(posts))
        updated_counts = self._add_counts(txn, count_basket_tags(baskets))
        all_counts = txn.read("report", _REPORT_SCHEMA).unionByName(
            updated_counts, allowMissingColumns=True
        )
        popular = build_tag_lookup(
            all_counts.groupBy("tag").agg(F.max("tag_count").alias("tag_count"))
        )

        newly_popular = updated_counts.filter(
            F.col("count_before").between(1, self._min_count - 1)
        )
        input_baskets = baskets
        if txn.has("waiting") and not newly_popular.isEmpty():
            backfill_tags = newly_popular.select(
                F.explode(F.array("tag", F.lit(_ANY_TAG))).alias("tag")
            ).distinct()
            input_baskets = baskets.unionByName(
                Lookup.store(backfill_tags, "tag")
                .fetch(txn.read("waiting"))
                .drop("tag")
            )
        related_lists = related.collect_related_lists(
            related.build_related_pairs(input_baskets, popular)
        )
        report_delta = updated_counts.drop("count_before").unionByName(
            related_lists, allowMissingColumns=True
        )
        txn.accumulate("report", report_delta, _merge_reports)

        index_key = F.explode(
            F.when(is_long_basket(), F.array(F.lit(_ANY_TAG))).otherwise(F.col("tags"))
        ).alias("tag")
        txn.append(
            "waiting",
            popular.discard(
                deduplicate_basket_tags(baskets).select(index_key, "*")
            ).orderBy("tag"),
        )

    def _add_counts(self, txn: StoreTransaction, batch_counts: DataFrame) -> DataFrame:
        """Store a batch's counts and return its popular tags with their ``tag_count`` and ``count_before``."""
        previous_counts = txn.read("counts", batch_counts.schema).withColumn(
            "count_before", F.col("tag_count")
        )
        batch_counts = txn.accumulate("counts", batch_counts, merge_counts)
        combined = (
            Lookup.measure(batch_counts, "tag")
            .fetch(previous_counts)
            .unionByName(batch_counts.withColumn("count_before", F.lit(0)))
        )
        return materialize(filter_popular_tags(merge_counts(combined), self._min_count))


class IncrementalAccountGains(IncrementalJob):
    """Maintain a summary per screen name, from which account activity and follower gain are derived.

    Merging summaries is order-independent, so each batch only appends its own, and a late-arriving post can
    still update an account's first observation.
    """

    columns = ("screen_name", "created_at", "verified", "followers_count")

    def summaries(self, version: int | None = None) -> DataFrame:
        """Return one row per account as of the given store version (default: latest)."""
        return growth.merge_summaries(
            self.store.snapshot(version).read("accounts", growth.SUMMARY_SCHEMA)
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return each account's current activity and follower gain alongside its gain at ``version``."""
        return growth.compare_gains(self.summaries(version), self.summaries())

    def fold(self, txn: StoreTransaction, posts: DataFrame) -> None:
        summaries = growth.summarize_accounts(posts.filter(all_not_null("screen_name")))
        txn.accumulate("accounts", summaries, growth.merge_summaries)


class IncrementalTagTrend(IncrementalJob):
    """Maintain the trend for one search text in one country.

    Distinct daily accounts are partitioned by day, so a batch reads only the days it affects.
    """

    columns = ("screen_name", "created_at", "text", "country_code", "place_type")
    _TREND_SCHEMA = "day date, user_count bigint, rolling_average double"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        needle: str = defaults.TRACKED_TEXT,
        country: str = defaults.TRACKED_COUNTRY,
    ) -> None:
        super().__init__(spark, root, needle=needle, country=country)
        self._needle = needle
        self._country = country

    def trend(self, version: int | None = None) -> DataFrame:
        """Return the trend as of the given store version (default: latest)."""
        return self.store.snapshot(version).read("trend", self._TREND_SCHEMA)

    def changes_since(self, version: int) -> DataFrame:
        """Return the current trend alongside its values at ``version``."""
        return trends.compare_trends(self.trend(version), self.trend())

    def fold(self, txn: StoreTransaction, posts: DataFrame) -> None:
        matches = trends.matching_posts(posts, self._needle, self._country)
        daily_users = matches.select(post_day(), "screen_name").distinct()
        if txn.has("sightings"):
            daily_users = self._not_seen_before(txn, materialize(daily_users))
        new_daily_users = txn.append("sightings", daily_users, by_day=F.col("day"))
        daily_counts = (
            new_daily_users.select(
                "day", all_not_null("screen_name").cast("long").alias("user_count")
            )
            .unionByName(txn.read("trend", self._TREND_SCHEMA).drop("rolling_average"))
            .groupBy("day")
            .agg(F.sum("user_count").alias("user_count"))
        )
        txn.replace("trend", trends.with_rolling_average(daily_counts))

    @staticmethod
    def _not_seen_before(txn: StoreTransaction, daily_users: DataFrame) -> DataFrame:
        existing = txn.read(
            "sightings",
            days=[day for (day,) in daily_users.select("day").distinct().collect()],
        )
        return daily_users.join(
            existing,
            [daily_users[name].eqNullSafe(existing[name]) for name in existing.columns],
            "left_anti",
        )
