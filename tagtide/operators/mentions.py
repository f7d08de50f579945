"""Mention rankings and hashtag propagation through mentions and quotes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions import text
from tagtide.functions.posts import text_contains, all_not_null
from tagtide.graph.connectivity import find_roots
from tagtide.operators.growth import (
    summarize_accounts,
    filter_verified_gains,
    verified_posts,
)
from tagtide.operators.lookup import Lookup
from tagtide.operators.running import with_running_aggregates
from tagtide.sources.scratch import materialize


def rank_most_mentioned(posts: DataFrame) -> DataFrame:
    """Rank mentioned accounts by distinct mentioners, excluding self-mentions, and add their follower gain.

    Ties share a rank. ``mention_posts`` counts each post once, even if it repeats the mention.
    """
    mentioned_name = F.explode(F.array_distinct(text.extract_mentions("text"))).alias(
        "name"
    )
    mention_counts = materialize(
        posts.filter(text_contains("@"))
        .select(F.col("screen_name").alias("author"), mentioned_name)
        .filter(F.col("name") != F.col("author"))
        .groupBy(F.col("name").alias("screen_name"))
        .agg(
            F.count_distinct("author").alias("mentioner_count"),
            F.count("*").alias("mention_posts"),
        )
    )
    # Counts that sum to m have fewer than sqrt(2m) distinct values, so the rank table stays small.
    num_ranked_higher = F.sum("count").over(
        Window.orderBy(F.desc("mentioner_count"))
    ) - F.col("count")
    ranks = (
        mention_counts.groupBy("mentioner_count")
        .count()
        .withColumn("rank", (num_ranked_higher + 1).cast("int"))
    )
    gains = filter_verified_gains(summarize_accounts(verified_posts(posts)))
    ranked = Lookup.store(ranks, "mentioner_count", "count").attach(
        mention_counts, "rank"
    )
    return ranked.join(gains, "screen_name", "left").select(
        "rank", *mention_counts.columns, "followers_gained"
    )


def _find_shared_tags(edges: DataFrame, adoptions: DataFrame) -> DataFrame:
    """For each edge from an account to a ``target``, find the shared tags that the target adopted first.

    Each edge is expanded with the tags of the endpoint that has fewer, then joined to the other endpoint's.
    This avoids a row explosion for accounts with many tags and many edges.
    """
    tag_counts = Lookup.store(adoptions.groupBy("screen_name").count(), "screen_name")
    sized_edges = tag_counts.salted_for(edges).attach(
        edges, F.col("count").alias("own_tags")
    )
    sized_edges = tag_counts.salted_for(edges, "target").attach(
        sized_edges, F.col("count").alias("target_tags"), on="target"
    )
    expand_account = F.col("own_tags") <= F.col("target_tags")
    account = F.col("screen_name")
    target = F.col("target")
    endpoints = {
        "lister": F.when(expand_account, account).otherwise(target),
        "other": F.when(expand_account, target).otherwise(account),
    }
    oriented_edges = materialize(sized_edges.withColumns(endpoints))

    adoption = F.struct("id", "adopted_at")
    adoption_lookup = Lookup.measure(adoptions, "screen_name").salted_for(
        oriented_edges, "lister"
    )
    edge_tags = adoption_lookup.attach(
        oriented_edges, "tag", adoption.alias("listed"), on="lister"
    )
    other_adoptions = adoptions.select(
        account.alias("other"), "tag", adoption.alias("found")
    )
    account_adoption = F.when(expand_account, F.col("listed")).otherwise(F.col("found"))
    target_adoption = F.when(expand_account, F.col("found")).otherwise(F.col("listed"))
    return (
        edge_tags.join(other_adoptions, ["other", "tag"])
        .filter(
            (target_adoption["adopted_at"] < account_adoption["adopted_at"])
            & (F.col("first_at") <= account_adoption["adopted_at"])
        )
        .select(
            "screen_name",
            "target",
            account_adoption["id"],
            account_adoption["adopted_at"],
            target_adoption["id"],
        )
        .toDF("screen_name", "target", "id", "created_at", "root")
    )


def _find_adoption_sources(references: DataFrame, adoptions: DataFrame) -> DataFrame:
    """Map each attributable adoption ``id`` to its ``source`` account and that account's adoption ID as ``root``."""
    edges = materialize(
        references.groupBy("screen_name", "target").agg(
            F.min("created_at").alias("first_at")
        )
    )
    events = _find_shared_tags(edges, adoptions).unionByName(
        references, allowMissingColumns=True
    )
    events = events.withColumn(
        "link", F.concat_ws(" ", F.length("target"), "target", "screen_name")
    )
    aggregates = {
        "referred_at": (F.max, F.when(~all_not_null("id"), F.unix_micros("created_at")))
    }
    candidates = with_running_aggregates(
        events, "link", F.unix_micros("created_at"), aggregates
    ).filter(all_not_null("id"))
    latest_source = F.min(
        F.struct(-F.col("referred_at"), F.col("target").alias("source"), "root")
    ).alias("best")
    return materialize(
        candidates.groupBy("id")
        .agg(latest_source)
        .select("id", "best.source", "best.root")
    )


def build_tag_cascades(posts: DataFrame) -> DataFrame:
    """Attribute each account's adoption of a tag to a source account and trace the cascade to its origin.

    A post references the accounts it mentions and its ``quoted_name``. An account's ``source`` is the earlier
    adopter it referenced most recently, at or before its own first use of the tag; ties are broken by name,
    ascending. ``origin`` is the root of the source chain, ``depth`` is the number of hops to it, and
    ``cascade_size`` is the number of accounts with that origin.
    """
    referenced_names = F.array_distinct(
        F.array_append(
            F.coalesce(text.extract_mentions("text"), F.array()), F.col("quoted_name")
        )
    )
    array_cols = [
        text.distinct_hashtags("text").alias("tags"),
        referenced_names.alias("names"),
    ]
    parsed_posts = materialize(
        posts.filter(all_not_null("screen_name", "created_at")).select(
            "screen_name", "created_at", *array_cols
        )
    )
    grouped_uses = parsed_posts.select("*", F.explode("tags").alias("tag")).groupBy(
        "tag", "screen_name"
    )
    first_uses = grouped_uses.agg(F.min("created_at").alias("adopted_at"))
    adoptions = materialize(
        first_uses.withColumn("id", F.monotonically_increasing_id())
    )
    references = parsed_posts.select(
        "screen_name", "created_at", F.explode("names").alias("target")
    )
    sources = _find_adoption_sources(
        references.filter(F.col("target") != F.col("screen_name")).distinct(), adoptions
    )

    roots = find_roots(sources).table.join(sources.select("id", "source"), "id")
    attributed = materialize(adoptions.join(roots, "id", "left"))
    cascade_sizes = (
        attributed.filter(all_not_null("root"))
        .groupBy("root")
        .agg((F.count("*") + 1).alias("cascade_size"))
    )
    origins = adoptions.select(
        F.col("id").alias("root"), F.col("screen_name").alias("origin")
    )
    cascade_lookup = Lookup.store(
        cascade_sizes.join(origins, "root"), "root", "cascade_size"
    )
    attributed = attributed.withColumn("root", F.coalesce("root", "id"))
    return cascade_lookup.attach(
        attributed, "origin", "cascade_size", how="left"
    ).select(
        "tag",
        "screen_name",
        "adopted_at",
        "source",
        F.coalesce("origin", "screen_name").alias("origin"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.coalesce("cascade_size", F.lit(1)).alias("cascade_size"),
    )
