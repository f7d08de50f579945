"""Detect pairs of accounts with coordinated or similar tag usage.

Both analyses use only uncommon tags. Popular tags are a weak signal that accounts are related, and
excluding them keeps every join key below ``min_count`` rows regardless of corpus size.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.functions.dates import MICROS_PER_SECOND
from tagtide.functions.posts import all_not_null
from tagtide.operators.hashtags import popular_tags, explode_tag_uses
from tagtide.operators.lookup import Lookup, get_shuffle_partitions
from tagtide.sources.scratch import materialize

_SIGNATURE_WORDS = tuple(f"signature_{word_index}" for word_index in range(4))
# Keeps floating-point error in a filter from rejecting a pair that is exactly on the threshold.
_FLOAT_TOLERANCE = 1e-9


def _get_uncommon_tag_uses(
    posts: DataFrame, min_count: int, *columns: str
) -> DataFrame:
    return popular_tags(posts, min_count).discard(
        explode_tag_uses(posts.filter(all_not_null(*columns)), *columns).distinct()
    )


def _order_account_pair(left_col: str, right_col: str) -> tuple[Column, Column]:
    return F.least(left_col, right_col).alias("account_a"), F.greatest(
        left_col, right_col
    ).alias("account_b")


def _repartition_by_tag(df: DataFrame) -> DataFrame:
    """Repartition by tag with a fixed partition count.

    Spark sizes tasks by their input, but a few input rows can expand into many pairs.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), "tag")


def _time_range_window(start_seconds: int, end_seconds: int) -> WindowSpec:
    tag_window = Window.partitionBy("tag").orderBy(F.unix_micros("created_at"))
    return tag_window.rangeBetween(
        start_seconds * MICROS_PER_SECOND, end_seconds * MICROS_PER_SECOND
    )


def _filter_candidate_uses(
    tag_uses: DataFrame, window_seconds: int, min_tags: int
) -> DataFrame:
    """Keep tag uses that have another use of the same tag within ``window_seconds``.

    Only accounts with such uses for at least ``min_tags`` distinct tags are retained.
    """
    nearby_count = F.count("*").over(
        _time_range_window(-window_seconds, window_seconds)
    )
    cooccurring_uses = materialize(
        tag_uses.withColumn("nearby", nearby_count)
        .filter(F.col("nearby") > 1)
        .drop("nearby")
    )
    account_tag_counts = cooccurring_uses.groupBy("screen_name").agg(
        F.count_distinct("tag").alias("tags")
    )
    candidate_accounts = materialize(
        account_tag_counts.filter(F.col("tags") >= min_tags)
    )
    return Lookup.measure(candidate_accounts, "screen_name", "tags").keep(
        cooccurring_uses
    )


def find_coordinated_pairs(
    posts: DataFrame,
    window_seconds: int = 60,
    min_tags: int = 3,
    min_count: int = defaults.POPULAR_MIN_COUNT,
) -> DataFrame:
    """Find account pairs that used at least ``min_tags`` uncommon tags within ``window_seconds`` of each other.

    Accounts that cannot reach ``min_tags`` are pruned first. Each use is then paired only with the
    subsequent uses of the same tag within the time window.
    """
    tag_uses = _filter_candidate_uses(
        _get_uncommon_tag_uses(posts, min_count, "screen_name", "created_at"),
        window_seconds,
        min_tags,
    )
    current_use = F.struct("created_at", "screen_name")
    cooccurrences = (
        _repartition_by_tag(tag_uses)
        .withColumn(
            "echoes",
            F.collect_list(current_use).over(_time_range_window(0, window_seconds)),
        )
        .withColumn("echo", F.explode("echoes"))
        .filter(
            (F.col("echo.screen_name") != F.col("screen_name"))
            & (F.col("echo") > current_use)
        )
        .groupBy("tag", *_order_account_pair("screen_name", "echo.screen_name"))
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("echo.created_at").alias("last_at"),
        )
    )
    return (
        cooccurrences.groupBy("account_a", "account_b")
        .agg(
            F.count("*").alias("shared_tags"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        .filter(F.col("shared_tags") >= min_tags)
    )


def _signature_bit(word_index: int) -> Column:
    """Return a tag's bit mask for one 64-bit signature word, or 0 if the tag hashes to another word."""
    bit_position = F.pmod(F.hash("tag"), F.lit(64 * len(_SIGNATURE_WORDS)))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_position % 64)
    return F.when(F.shiftright(bit_position, 6) == word_index, bit_mask).otherwise(0)


def _get_prefix_tags(tag_uses: DataFrame, threshold: float, min_tags: int) -> DataFrame:
    """Return each account's prefix: the tags that could be the rarest one shared with a similar account.

    Each row includes the account's set ``size`` and signature, and the number of tags ``remaining``
    from that tag onward. Tags are ranked using a frequency histogram, which has fewer than
    ``min_count`` rows even for an account with millions of tags.
    """
    histogram = tag_uses.groupBy("screen_name", "holders").agg(
        F.count("*").alias("tags"),
        *(
            F.bit_xor(_signature_bit(word_index)).alias(name)
            for word_index, name in enumerate(_SIGNATURE_WORDS)
        ),
    )
    cumulative_window = Window.partitionBy("screen_name").orderBy(F.desc("holders"))
    account_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.select(
        "screen_name",
        "holders",
        F.sum("tags").over(account_window).alias("size"),
        F.sum("tags").over(cumulative_window).alias("remaining"),
        *(
            F.bit_xor(name).over(account_window).alias(name)
            for name in _SIGNATURE_WORDS
        ),
    )
    size = F.col("size")
    prefix_buckets = ranked.filter(
        (F.col("holders") > 1)
        & (size >= min_tags)
        & (F.col("remaining") >= threshold * size)
    )
    return tag_uses.join(prefix_buckets, ["screen_name", "holders"]).drop("holders")


def _generate_candidate_pairs(
    tag_uses: DataFrame, threshold: float, min_tags: int
) -> DataFrame:
    prefix_tags = materialize(_get_prefix_tags(tag_uses, threshold, min_tags))
    total_size = F.col("small.size") + F.col("large.size")
    min_overlap = total_size * (threshold / (1 + threshold))
    # The Hamming distance between signatures is a lower bound on the number of tags in only one of the two sets.
    hamming_distance = sum(
        F.bit_count(F.col(f"small.{name}").bitwiseXOR(F.col(f"large.{name}")))
        for name in _SIGNATURE_WORDS
    )
    return (
        _repartition_by_tag(prefix_tags)
        .alias("small")
        .join(prefix_tags.alias("large"), "tag")
        .filter(F.least("small.remaining", "large.remaining") >= min_overlap)
        .filter(total_size - hamming_distance >= 2 * min_overlap)
        .filter(
            F.struct("small.size", "small.screen_name")
            < F.struct("large.size", "large.screen_name")
        )
        .select(
            F.col("small.screen_name").alias("smaller"),
            F.col("large.screen_name").alias("larger"),
            total_size.alias("sizes"),
        )
        .distinct()
    )


def find_similar_pairs(
    posts: DataFrame,
    min_similarity: float = 0.4,
    min_tags: int = 3,
    min_count: int = defaults.POPULAR_MIN_COUNT,
) -> DataFrame:
    """Find all account pairs whose uncommon tag sets have a Jaccard ``similarity`` of at least ``min_similarity``.

    Prefix and position filters (Xiao et al., 2008) and a bitmap filter (Sandes et al., 2017) prune
    most pairs with no false negatives. The remaining candidates are verified with joins, so no tag
    set is collected into a single row.
    """
    account_count = F.count("*").over(Window.partitionBy("tag"))
    tag_uses = materialize(
        _get_uncommon_tag_uses(posts, min_count, "screen_name").withColumn(
            "holders", account_count
        )
    )
    shared_tag_uses = tag_uses.filter(F.col("holders") > 1).drop("holders")
    smaller_set_uses = shared_tag_uses.withColumnRenamed("screen_name", "smaller")
    candidates = Lookup.store(
        _generate_candidate_pairs(
            tag_uses, min_similarity - _FLOAT_TOLERANCE, min_tags
        ),
        "smaller",
    )
    overlap = F.count("*")
    return (
        candidates.salted_for(smaller_set_uses)
        .attach(smaller_set_uses, "larger", "sizes")
        .join(
            shared_tag_uses.withColumnRenamed("screen_name", "larger"),
            ["larger", "tag"],
        )
        .groupBy(*_order_account_pair("smaller", "larger"))
        .agg(
            overlap.cast("int").alias("shared_tags"),
            (overlap / (F.max("sizes") - overlap)).alias("similarity"),
        )
        .filter(F.col("similarity") >= min_similarity)
    )
