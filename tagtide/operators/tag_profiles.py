"""Hashtag profiles: audience, geographic distribution and co-occurring words."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.functions import text
from tagtide.functions.dates import SECONDS_PER_HOUR
from tagtide.functions.posts import (
    has_country_code,
    observation,
    post_week,
    all_not_null,
)
from tagtide.operators.baskets import build_popular_baskets, deduplicate_basket_tags
from tagtide.operators.hashtags import explode_tag_uses
from tagtide.operators.lookup import Lookup, find_hot_keys, get_shuffle_partitions
from tagtide.operators.ranking import most_frequent, rank_top_n_per_group
from tagtide.sources.scratch import materialize, materialize_with

_CUBE_USES_PER_TASK = 400_000


def _explode_tags_with_null(tags: Column) -> Column:
    """Explode into one row per distinct tag, plus a null-tag row used for post-level totals."""
    distinct_tags = F.coalesce(F.array_distinct(tags), F.array())
    return F.explode(F.array_append(distinct_tags, F.lit(None).cast("string"))).alias(
        "tag"
    )


def summarize_tag_audience(posts: DataFrame) -> DataFrame:
    """Return each tag's account count, reach (sum of latest follower counts) and top account's share of uses."""
    posts_with_account = posts.filter(all_not_null("screen_name"))
    latest_followers = F.max(F.when(all_not_null("followers_count"), observation()))[
        "followers_count"
    ]
    account_stats = posts_with_account.groupBy("screen_name").agg(
        F.count("*").alias("posts"),
        F.coalesce(latest_followers, F.lit(0)).alias("followers"),
    )
    uses = (
        explode_tag_uses(posts_with_account, "screen_name")
        .groupBy("tag", "screen_name")
        .agg(F.count("*").alias("uses"))
    )
    return (
        Lookup.store(account_stats, "screen_name", "posts")
        .attach(uses, "followers")
        .groupBy("tag")
        .agg(
            F.count("*").alias("account_count"),
            F.try_sum("followers").alias("reach"),
            most_frequent("screen_name", "uses").alias("top_account"),
            (F.max("uses") / F.sum("uses")).alias("top_share"),
        )
    )


def rank_tags_by_country(posts: DataFrame, limit: int = 20) -> DataFrame:
    """Rank each country's top tags by distinct accounts.

    ``lift`` is the tag's share of accounts in the country divided by its share across all countries.
    """
    located_posts = posts.filter(all_not_null("country_code", "screen_name"))
    uses = located_posts.select(
        "country_code", "screen_name", _explode_tags_with_null(text.hashtags("text"))
    )
    # Nulls mark subtotals: a null tag covers all posts, tagged or not, and a null country covers all countries.
    counts = materialize(
        uses.groupingSets(
            [("country_code", "tag"), ("tag",)], "country_code", "tag"
        ).agg(F.count_distinct("screen_name").alias("account_count"))
    )
    has_country = all_not_null("country_code")
    has_tag = all_not_null("tag")
    account_count = F.col("account_count")
    country_totals = counts.filter(has_country & ~has_tag).select(
        "country_code", account_count.alias("in_country")
    )
    tag_totals = counts.filter(~has_country & has_tag).select(
        "tag", account_count.alias("with_tag")
    )
    total_accounts = (
        counts.filter(~has_country & ~has_tag).agg(F.max(account_count)).scalar()
    )
    ranked = rank_top_n_per_group(
        counts.filter(has_country & has_tag),
        ["country_code"],
        [account_count.desc(), "tag"],
        limit,
    )
    lift = (account_count / F.col("in_country")) / (F.col("with_tag") / total_accounts)
    return (
        ranked.join(country_totals, "country_code")
        .join(tag_totals, "tag")
        .select("country_code", "rank", "tag", "account_count", lift.alias("lift"))
    )


def compute_country_spread(posts: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Rank countries by when they adopted each tag, with the lag in hours behind the first country.

    A tag has reached a country once ``min_accounts`` accounts have used it there, so that a single traveller
    or bot doesn't count. Malformed country codes are excluded.
    """
    located_posts = posts.filter(
        all_not_null("created_at", "screen_name") & has_country_code()
    )
    keys = ["tag", "country_code"]
    adoptions = (
        explode_tag_uses(located_posts, "country_code", "screen_name", "created_at")
        .groupBy(*keys, "screen_name")
        .agg(F.min("created_at").alias("reached_at"))
    )
    reached = rank_top_n_per_group(
        adoptions, keys, ["reached_at"], min_accounts
    ).filter(F.col("rank") == min_accounts)
    tag_window = Window.partitionBy("tag").orderBy("reached_at", "country_code")
    epoch_seconds = F.unix_seconds("reached_at")
    return reached.select(
        "tag",
        F.row_number().over(tag_window).alias("rank"),
        "country_code",
        "reached_at",
        (
            (epoch_seconds - F.min(epoch_seconds).over(tag_window)) / SECONDS_PER_HOUR
        ).alias("hours_behind"),
    )


def rank_context_words(
    posts: DataFrame, min_count: int = defaults.POPULAR_MIN_COUNT, limit: int = 20
) -> DataFrame:
    """Rank the plain words that co-occur with each popular tag by the Jaccard similarity of their post sets."""
    with_words = posts.withColumn("words", F.array_distinct(text.words("text")))
    baskets = materialize(
        deduplicate_basket_tags(
            build_popular_baskets(
                with_words, "words", min_count=min_count, bare_only=False
            )
        )
    )
    uses = baskets.select("words", F.explode("tags").alias("tag"))
    # Use explode_outer: with explode, Spark infers a filter that tokenizes the text a second time.
    word = F.explode_outer("words").alias("word")
    word_counts = (
        with_words.select(word).groupBy("word").agg(F.count("*").alias("word_posts"))
    )
    tag_counts = uses.groupBy("tag").agg(F.count("*").alias("tag_posts"))
    pairs = (
        uses.select("tag", word)
        .groupBy("tag", "word")
        .agg(F.count("*").alias("shared_posts"))
    )
    pairs = Lookup.store(
        word_counts.filter(all_not_null("word")), "word", "word_posts"
    ).attach(pairs, "word_posts")
    pairs = Lookup.store(tag_counts, "tag", "tag_posts").attach(pairs, "tag_posts")
    shared_posts = F.col("shared_posts")
    jaccard = shared_posts / (F.col("tag_posts") + F.col("word_posts") - shared_posts)
    scored_pairs = pairs.select("tag", "word", "shared_posts", jaccard.alias("weight"))
    return rank_top_n_per_group(
        scored_pairs, ["tag"], [F.desc("weight"), "word"], limit
    )


def _partition_uses_by_account(baskets: DataFrame, size: int) -> DataFrame:
    """Explode materialized baskets into tag uses with a ``count``, repartitioned by tag and account.

    The partition count scales with ``size``, the total number of uses, to keep tasks small. Co-locating an
    account's uses of a tag lets its subtotals be computed without another shuffle. Only hot keys are
    pre-aggregated: other accounts have few duplicate rows, and aggregating them would exhaust task memory.
    """
    account_uses = baskets.groupBy("screen_name").agg(
        F.sum(F.array_size("tags") + 1).alias("uses")
    )
    hot_keys = find_hot_keys(
        account_uses.filter(all_not_null("screen_name")), "screen_name", "uses", size
    )
    is_hot = F.isnull("screen_name") | F.col("screen_name").isin(*hot_keys)
    uses = baskets.select(
        "screen_name", "country_code", "week", _explode_tags_with_null(F.col("tags"))
    )
    counts = (
        uses.filter(~is_hot)
        .withColumn("count", F.lit(1))
        .union(uses.filter(is_hot).groupBy(uses.columns).count())
    )
    num_partitions = max(
        get_shuffle_partitions(baskets.sparkSession), size // _CUBE_USES_PER_TASK
    )
    return counts.repartition(num_partitions, "tag", "screen_name")


def build_usage_cube(
    posts: DataFrame, min_count: int = defaults.POPULAR_MIN_COUNT
) -> DataFrame:
    """Build a cube of post and distinct account counts by popular tag, country and week, with all subtotals.

    Subtotals across tags count each post once, even if it contains several popular tags.
    """
    baskets = build_popular_baskets(
        posts,
        "country_code",
        post_week(),
        "screen_name",
        min_count=min_count,
        bare_only=False,
    )
    baskets, total_uses = materialize_with(baskets, F.sum(F.array_size("tags") + 1))
    partitioned_uses = _partition_uses_by_account(baskets, total_uses or 0)
    subtotal_flags = [
        F.struct(
            F.lit(all_countries).alias("all_countries"),
            F.lit(all_weeks).alias("all_weeks"),
        )
        for all_countries, all_weeks in product((False, True), repeat=2)
    ]
    group_keys = (
        "tag",
        "country_code",
        "week",
        "all_tags",
        "all_countries",
        "all_weeks",
    )
    return (
        partitioned_uses.select(
            "*", F.isnull("tag").alias("all_tags"), F.inline(F.array(*subtotal_flags))
        )
        .withColumn(
            "country_code", F.when(~F.col("all_countries"), F.col("country_code"))
        )
        .withColumn("week", F.when(~F.col("all_weeks"), F.col("week")))
        .groupBy(*group_keys, "screen_name")
        .agg(F.sum("count").alias("posts"))
        .groupBy(*group_keys)
        .agg(
            F.sum("posts").alias("post_count"),
            F.count("screen_name").alias("account_count"),
        )
    )
