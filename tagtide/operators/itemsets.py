"""Frequent itemset and association rule mining for hashtags.

Candidates are generated by extending frequent itemsets one tag at a time (Apriori: Agrawal and
Srikant, 1994). MLlib's FP-growth has no limit on itemset size, so a single spam list of 200 tags
that is posted often enough would make it enumerate 2^200 itemsets.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.text import distinct_hashtags, join_tags, split_tags
from tagtide.operators.baskets import (
    members_in_pieces,
    aggregate_baskets,
    count_tagged_posts,
    slice_tags_from,
    thinned,
)
from tagtide.operators.lookup import Lookup
from tagtide.sources.scratch import materialize

MAX_SET_SIZE = 4
MIN_SUPPORT = 5
SUPPORT_DIVISOR = 1000


def _extend_itemsets(occurrences: DataFrame, frequent_itemsets: Lookup) -> DataFrame:
    """Extend itemsets with each later tag in the basket, keeping candidates whose suffix is frequent.

    The suffix is the candidate without its first tag.
    """
    candidates = occurrences.select(
        "*", F.posexplode("tags").alias("place", "tag")
    ).select(
        F.concat_ws(" ", "members", "tag").alias("members"),
        slice_tags_from(F.col("place") + 1).alias("tags"),
        "posts",
    )
    suffix = F.substr("members", F.instr("members", " ") + 1)
    return frequent_itemsets.keep(
        candidates.withColumn("tail", suffix), on="tail"
    ).drop("tail")


def mine_tag_sets(
    posts: DataFrame,
    max_size: int = MAX_SET_SIZE,
    min_support: int = MIN_SUPPORT,
    support_divisor: int = SUPPORT_DIVISOR,
) -> DataFrame:
    """Mine all frequent itemsets of 1 to ``max_size`` tags, as ``tags``, ``set_size``, ``support`` and ``share``.

    An itemset is frequent if it appears in at least ``min_support`` posts and in at least
    ``1 / support_divisor`` of all tagged posts. ``share`` is its support as a fraction of tagged posts.
    """
    baskets = materialize(aggregate_baskets(posts, distinct_hashtags("text")))
    total_tagged_posts = count_tagged_posts(baskets)
    support = F.col("support")

    def build_frequent_lookup(candidates: DataFrame) -> Lookup:
        support_counts = candidates.groupBy("members").agg(
            F.sum("posts").alias("support")
        )
        frequent_itemsets = support_counts.filter(
            (support >= min_support) & (support * support_divisor >= total_tagged_posts)
        )
        return Lookup.store(frequent_itemsets, "members", "support")

    levels = [
        build_frequent_lookup(
            baskets.select(F.explode("tags").alias("members"), "posts")
        )
    ]
    occurrences = members_in_pieces(thinned(baskets, levels[0])).select(
        F.col("tag").alias("members"),
        slice_tags_from(F.col("place") + 1).alias("tags"),
        "posts",
    )
    while len(levels) < max_size:
        # Materialize the frequent itemsets that can still be extended, to avoid recomputing earlier levels.
        extendable_itemsets = materialize(
            levels[-1].keep(occurrences.filter(F.array_size("tags") > 0))
        )
        occurrences = _extend_itemsets(extendable_itemsets, levels[-1])
        levels.append(build_frequent_lookup(occurrences))

    level_dfs = (
        level.table.withColumn("set_size", F.lit(size))
        for size, level in enumerate(levels, start=1)
    )
    return reduce(DataFrame.unionByName, level_dfs).select(
        F.col("members").alias("tags"),
        "set_size",
        "support",
        (support / total_tagged_posts).alias("share"),
    )


def filter_multi_tag_sets(tag_sets: DataFrame) -> DataFrame:
    """Filter to itemsets with two or more tags."""
    return tag_sets.filter(F.col("set_size") > 1).select("tags", "set_size", "support")


def derive_association_rules(
    tag_sets: DataFrame, min_confidence: float = 0.5
) -> DataFrame:
    """Derive ``antecedent`` -> ``consequent`` association rules that meet ``min_confidence`` from frequent itemsets."""
    itemset_lookup = Lookup.measure(tag_sets, "tags", "support")
    members = split_tags("tags")
    rules = (
        filter_multi_tag_sets(tag_sets)
        .withColumn("consequent", F.explode(members))
        .withColumn(
            "antecedent", join_tags(F.array_remove(members, F.col("consequent")))
        )
    )
    rules = itemset_lookup.attach(
        rules, F.col("support").alias("antecedent_support"), on="antecedent"
    )
    rules = itemset_lookup.attach(
        rules, F.col("share").alias("consequent_share"), on="consequent"
    )
    confidence = F.col("support") / F.col("antecedent_support")
    return rules.filter(confidence >= min_confidence).select(
        "antecedent",
        "consequent",
        "support",
        confidence.alias("confidence"),
        (confidence / F.col("consequent_share")).alias("lift"),
    )
