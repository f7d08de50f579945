"""Hashtag co-occurrence report: each popular tag with the popular tags that appear in the same posts."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.functions import text
from tagtide.functions.dates import DAYS_PER_WEEK
from tagtide.functions.posts import post_week, all_not_null
from tagtide.operators.baskets import (
    is_long_basket,
    members_in_pieces,
    aggregate_baskets,
    build_popular_tag_lookup,
    slice_tags_from,
    thinned,
    deduplicate_basket_tags,
)
from tagtide.operators.hashtags import top_tags
from tagtide.operators.lookup import Lookup, get_shuffle_partitions
from tagtide.sources.scratch import materialize


def build_report_baskets(posts: DataFrame, clean_related: bool = False) -> DataFrame:
    """Aggregate posts into the tag baskets from which the report derives both counts and co-occurrences.

    Tags keep trailing punctuation, so ``#a,`` adds to the count of ``a`` but not to its
    co-occurrences. With ``clean_related`` it adds to both.
    """
    return aggregate_baskets(
        posts, text.hashtags("text") if clean_related else text.raw_hashtags("text")
    )


def build_related_pairs(baskets: DataFrame, popular: Lookup) -> DataFrame:
    """Return the distinct pairs ``tag <= other`` of popular tags that share a basket, including self-pairs.

    Baskets are filtered to popular tags first, so pairs with an unpopular tag are never generated.
    """
    basket_tags = members_in_pieces(thinned(baskets, popular))
    return basket_tags.select(
        "tag", F.explode(slice_tags_from(F.col("place"))).alias("other")
    ).distinct()


def collect_related_lists(pairs: DataFrame) -> DataFrame:
    """Collect a sorted array of ``related`` tags for each tag in the pairs."""
    both_directions = F.array(
        F.struct("tag", "other"),
        F.struct(F.col("other").alias("tag"), F.col("tag").alias("other")),
    )
    directed_pairs = pairs.select(F.inline(both_directions))
    return directed_pairs.groupBy("tag").agg(
        F.sort_array(F.collect_set("other")).alias("related")
    )


def build_report_from_pairs(pairs: DataFrame, popular: Lookup) -> DataFrame:
    """Return ``tag``, ``tag_count`` and ``related`` for every tag in the pairs."""
    return popular.attach(collect_related_lists(pairs), "tag_count").select(
        "tag", "tag_count", "related"
    )


def build_related_tag_report(
    posts: DataFrame,
    min_count: int = defaults.POPULAR_MIN_COUNT,
    *,
    clean_related: bool = False,
    include_self: bool = True,
) -> DataFrame:
    """Build the full report in a single scan of the posts.

    By default, only uses without trailing punctuation count as co-occurrences, so a popular tag that always
    has punctuation gets no row; ``clean_related`` lifts this restriction. Each tag appears in its own
    ``related`` list unless ``include_self`` is false.
    """
    baskets = materialize(build_report_baskets(posts, clean_related))
    popular = build_popular_tag_lookup(baskets, min_count)
    report = build_report_from_pairs(build_related_pairs(baskets, popular), popular)
    return (
        report
        if include_self
        else report.withColumn("related", F.array_remove("related", F.col("tag")))
    )


def build_top_tags_report(
    posts: DataFrame,
    top: int = defaults.TOP_TAGS,
    min_count: int = defaults.POPULAR_MIN_COUNT,
) -> DataFrame:
    """Build the report for the ``top`` most used tags, ranking first so that only their lists are computed."""
    baskets = materialize(build_report_baskets(posts))
    popular = build_popular_tag_lookup(baskets, min_count)
    baskets = materialize(thinned(baskets, popular))
    candidate_tags = popular.attach(
        baskets.select(F.explode("tags").alias("tag")).distinct(), "tag_count"
    )
    # Safe to broadcast: the top-N list is bounded regardless of corpus size.
    basket_tags = members_in_pieces(baskets).join(
        F.broadcast(top_tags(candidate_tags, top)), "tag"
    )
    pairs = basket_tags.select(
        "tag", "tag_count", F.explode("tags").alias("other")
    ).distinct()
    return pairs.groupBy("tag", "tag_count").agg(
        F.sort_array(F.collect_list("other")).alias("related")
    )


def rank_report_tags(report: DataFrame, limit: int = defaults.TOP_TAGS) -> DataFrame:
    """Return the top ``limit`` report rows with ``related`` as a string, which may include lower-ranked tags.

    Tags are ranked without their large arrays, which are joined back afterwards, so the report is read twice.
    """
    top = top_tags(report.select("tag", "tag_count"), limit)
    related_lists = report.select("tag", "related")
    return related_lists.join(top, "tag").select(
        "rank", "tag", "tag_count", text.join_tags("related").alias("related")
    )


def compare_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the new report with each tag's ``previous_count`` and number of newly related tags."""
    previous = old.select(
        "tag", F.col("tag_count").alias("previous_count"), F.col("related").alias("had")
    )
    added_tags = F.array_except("related", F.coalesce("had", F.array()))
    return new.join(previous, "tag", "left").select(
        "tag",
        "tag_count",
        text.join_tags("related").alias("related"),
        "previous_count",
        F.array_size(added_tags).alias("added_related"),
    )


def _explode_cooccurring_tags(baskets: DataFrame, popular: Lookup) -> DataFrame:
    """Pair each popular ``tag`` with every ``other`` tag in the same basket, keeping the basket's ``week``.

    Unpopular tags are paired separately, so baskets that are identical after filtering can still be merged.
    """
    popular_pairs = members_in_pieces(thinned(baskets, popular)).select(
        "tag", "week", F.explode("tags").alias("other")
    )
    split_baskets = thinned(baskets.withColumn("lost", F.col("tags")), popular)
    split_baskets = split_baskets.withColumn("lost", F.array_except("lost", "tags"))
    unpopular_pairs = members_in_pieces(
        split_baskets.filter(F.array_size("lost") > 0)
    ).select("tag", "week", F.explode("lost"))
    return popular_pairs.union(unpopular_pairs)


def _explode_short_basket_cooccurrences(
    baskets: DataFrame, popular: Lookup
) -> DataFrame:
    """Like ``_explode_cooccurring_tags``, for baskets too short to be worth pre-filtering. Repartitions them once."""
    # Serialize the tags to a string, which is smaller to shuffle than an array.
    serialized = deduplicate_basket_tags(baskets).select(
        "week", text.join_tags("tags").alias("tags")
    )
    repartitioned = serialized.repartition(
        get_shuffle_partitions(baskets.sparkSession), "week", "tags"
    )
    basket_tags = repartitioned.withColumn("tags", text.split_tags("tags")).withColumn(
        "tag", F.explode_outer("tags")
    )
    filtered = (
        popular.keep(basket_tags)
        if popular.few_keys is None
        else basket_tags.filter(F.col("tag").isin(popular.few_keys))
    )
    return filtered.select("tag", "week", F.explode("tags").alias("other"))


def _weekly_pairs(baskets: DataFrame, popular: Lookup) -> DataFrame:
    """Return each ``week``'s pairs ``tag_a <= tag_b`` that include a popular tag.

    The flags ``for_a`` and ``for_b`` indicate which of the two tags the pair counts toward.
    """
    short_baskets = baskets.filter(~is_long_basket())
    long_baskets = materialize(baskets.filter(is_long_basket()))
    pairs = _explode_short_basket_cooccurrences(short_baskets, popular).unionByName(
        _explode_cooccurring_tags(long_baskets, popular)
    )
    tag, other = F.col("tag"), F.col("other")
    return pairs.groupBy(
        "week",
        F.least(tag, other).alias("tag_a"),
        F.greatest(tag, other).alias("tag_b"),
    ).agg(F.bool_or(tag <= other).alias("for_a"), F.bool_or(tag > other).alias("for_b"))


def _days_since_previous(week_window: WindowSpec) -> Column:
    return F.datediff("week", F.lag("week").over(week_window))


def compute_cooccurrence_drift(
    posts: DataFrame, min_count: int = defaults.POPULAR_MIN_COUNT
) -> DataFrame:
    """Count the co-occurring tags that each popular tag ``kept``, ``gained`` and ``lost`` week over week.

    A tag has a row for a given week only if it was used in both that week and the previous one.
    """
    baskets = materialize(aggregate_baskets(posts, text.hashtags("text"), post_week()))
    popular = build_popular_tag_lookup(baskets, min_count)
    # Self-pairs mark the weeks in which a tag was used, even with no co-occurring tags.
    pairs = _weekly_pairs(baskets.filter(all_not_null("week")), popular)
    gap = F.col("gap")
    is_cooccurrence = F.col("tag_a") != F.col("tag_b")
    counted_tags = F.array(
        F.when(F.col("for_a"), F.col("tag_a")), F.when(F.col("for_b"), F.col("tag_b"))
    )
    weekly_counts = (
        pairs.withColumn(
            "gap",
            _days_since_previous(Window.partitionBy("tag_a", "tag_b").orderBy("week")),
        )
        .withColumn("tag", F.explode(counted_tags))
        .filter(all_not_null("tag"))
        .groupBy("tag", "week")
        .agg(
            F.count_if(is_cooccurrence).alias("companions"),
            F.count_if(is_cooccurrence & (gap == DAYS_PER_WEEK)).alias("kept"),
        )
    )
    tag_window = Window.partitionBy("tag").orderBy("week")
    gained = F.col("companions") - F.col("kept")
    lost = F.lag("companions").over(tag_window) - F.col("kept")
    return (
        weekly_counts.withColumns(
            {"gained": gained, "lost": lost, "gap": _days_since_previous(tag_window)}
        )
        .filter(gap == DAYS_PER_WEEK)
        .drop("companions", "gap")
        .withColumn(
            "stability",
            F.try_divide("kept", F.col("kept") + F.col("gained") + F.col("lost")),
        )
    )
