"""Hashtag recommendations for accounts, using item-based collaborative filtering.

Within this module, a candidate tag is identified by its popularity rank (``choice``), which also breaks ties.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.dates import DAYS_PER_WEEK, utc_day
from tagtide.functions.posts import all_not_null
from tagtide.functions.text import distinct_hashtags
from tagtide.models.holdout import first_test_day
from tagtide.models.tally import VETO
from tagtide.models.voting import with_best_choices
from tagtide.operators.baskets import count_pairs, aggregate_baskets, thinned
from tagtide.operators.links import both_directions
from tagtide.operators.lookup import Lookup
from tagtide.operators.ranking import rank_top_n_per_group, with_global_rank
from tagtide.operators.tag_series import filter_attributed_posts
from tagtide.sources.scratch import materialize

# Scale votes to integers so that their sums don't depend on row order.
_VOTE_SCALE = 1_000_000
_MAX_CHOICES_PER_ROW = 4096
# Accounts with more tags than this never have them collected into a single row.
_TAGS_PER_ROW = 4096


def _build_vote_lookup(
    baskets: DataFrame, candidates: Lookup, min_confidence: float
) -> Lookup:
    """Build a lookup of each candidate's votes: a ``score`` per co-occurring ``choice`` that meets ``min_confidence``.

    An account counts once per distinct basket, however often it posts that basket. Each candidate also has
    a self-vote with a null score, which marks it as already used.
    """
    basket_counts = materialize(
        baskets.groupBy("tags").agg(F.count("*").alias("posts"))
    )
    pair_counts = both_directions(
        count_pairs(materialize(thinned(basket_counts, candidates)), candidates)
    )
    rules = candidates.attach(
        pair_counts, F.col("rank").alias("choice"), on="neighbour"
    )
    confidence = F.col("shared_posts") / F.col("users")
    rule_votes = (
        candidates.attach(rules, "users")
        .filter(confidence >= min_confidence)
        .select("tag", "choice", (confidence * _VOTE_SCALE).cast("long").alias("score"))
    )
    self_votes = candidates.table.select("tag", F.col("rank").alias("choice"))
    vote_lookup = Lookup.store(
        rule_votes.unionByName(self_votes, allowMissingColumns=True), "tag"
    )
    return vote_lookup.weighted_by(candidates.table, "tag", "users")


def _tally(uses: DataFrame, ballots: Lookup, count: int) -> DataFrame:
    """Return each account's top ``count`` unused candidates by total score, using a distributed aggregation."""
    scored = (
        ballots.attach(uses, "choice", "score")
        .groupBy("screen_name", "choice")
        .agg(
            F.sum("score").alias("score"),
            F.bool_and(all_not_null("score")).alias("unused"),
        )
        .filter("unused")
    )
    top_candidates = rank_top_n_per_group(
        scored, ["screen_name"], [F.desc("score"), "choice"], count
    )
    return top_candidates.select("screen_name", "rank", "choice")


def _score_tag_lists(
    uses: DataFrame, ballots: Lookup, candidates: Lookup, count: int
) -> DataFrame:
    """Rank candidates like ``_tally`` for accounts whose tags fit in one row, without shuffling their votes."""
    weight = F.coalesce("score", F.lit(VETO))
    votes = candidates.attach(ballots.table, "users").select(
        "tag", "choice", weight, "users"
    )
    tag_lists = (
        uses.repartition("screen_name")
        .groupBy("screen_name")
        .agg(F.collect_list("tag").alias("keys"))
    )
    return (
        with_best_choices(
            tag_lists, votes.toDF("key", "choice", "weight", "demand"), count
        )
        .select("screen_name", F.posexplode("best.choice").alias("place", "choice"))
        .select("screen_name", (F.col("place") + 1).alias("rank"), "choice")
    )


def _backfill_with_popular_tags(
    accounts: DataFrame, excluded: DataFrame, count: int
) -> DataFrame:
    """Generate enough of the most popular candidates per account to fill ``count`` slots after exclusions."""
    max_rank = F.col("used_tags") + count
    # An account with millions of tags needs as many choices, so generate them in chunks across several tasks.
    chunk_starts = F.explode(
        F.sequence(F.lit(1), max_rank, F.lit(_MAX_CHOICES_PER_ROW))
    ).alias("first")
    choices = F.sequence(
        "first", F.least(max_rank, F.col("first") + _MAX_CHOICES_PER_ROW - 1)
    )
    return (
        accounts.select("*", chunk_starts)
        .repartition("screen_name", "first")
        .select("screen_name", F.explode(choices).alias("choice"))
        .join(excluded, ["screen_name", "choice"], "left_anti")
    )


def recommend_tags(
    posts: DataFrame, count: int = 10, min_users: int = 5, min_confidence: float = 0.01
) -> DataFrame:
    """Recommend ``count`` unused tags, with their ``rank``, to each account that has used at least one tag.

    Candidates are the tags used by at least ``min_users`` accounts. The model is the uncapped set of
    co-occurrence association rules that meet ``min_confidence``, and a candidate's score is summed over all
    the rules of the account's tags. Remaining slots are backfilled by popularity, so an account gets fewer
    than ``count`` recommendations only if it has used all the other candidates.
    """
    valid_posts = posts.filter(all_not_null("screen_name"))
    baskets = materialize(
        aggregate_baskets(valid_posts, distinct_hashtags("text"), "screen_name")
    )
    uses = materialize(
        baskets.select("screen_name", F.explode("tags").alias("tag")).distinct()
    )
    accounts = materialize(
        uses.groupBy("screen_name").agg(F.count("*").alias("used_tags"))
    )
    user_counts = (
        uses.groupBy("tag")
        .agg(F.count("*").alias("users"))
        .filter(F.col("users") >= min_users)
    )
    candidates = Lookup.store(
        with_global_rank(user_counts, [F.desc("users"), "tag"]), "tag", "users"
    )
    vote_lookup = _build_vote_lookup(baskets, candidates, min_confidence)

    heavy_accounts = Lookup.measure(
        accounts.filter(F.col("used_tags") > _TAGS_PER_ROW), "screen_name", "used_tags"
    )
    regular_recs = _score_tag_lists(
        heavy_accounts.discard(uses), vote_lookup, candidates, count
    )
    scored_recs = materialize(
        regular_recs.union(_tally(heavy_accounts.keep(uses), vote_lookup, count))
    )

    incomplete_accounts = accounts.join(
        scored_recs.filter(F.col("rank") == count), "screen_name", "left_anti"
    )
    incomplete = Lookup.store(incomplete_accounts, "screen_name", "used_tags")
    partial_recs = incomplete.keep(scored_recs).withColumnRenamed("rank", "place")
    excluded = partial_recs.drop("place").union(
        candidates.attach(incomplete.keep(uses), "rank").select("screen_name", "rank")
    )
    combined = partial_recs.unionByName(
        _backfill_with_popular_tags(incomplete.table, excluded, count),
        allowMissingColumns=True,
    )
    backfilled = rank_top_n_per_group(
        combined, ["screen_name"], [F.asc_nulls_last("place"), "choice"], count
    )
    recommendations = scored_recs.unionByName(
        backfilled.filter(F.isnull("place")).drop("place")
    )
    candidates_by_rank = candidates.keyed_by("rank", "users")
    return candidates_by_rank.attach(recommendations, "tag", on="choice").select(
        "screen_name", "rank", "tag"
    )


def recommend_with_holdout(posts: DataFrame, days: int = DAYS_PER_WEEK) -> DataFrame:
    """Recommend tags using only posts before the last ``days``, which are held out for evaluation."""
    valid_posts = filter_attributed_posts(posts)
    return recommend_tags(
        valid_posts.filter(utc_day("created_at") < first_test_day(valid_posts, days))
    )
