"""Match posts against a watchlist of search terms."""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.functions.posts import is_from_country, text_contains, all_not_null
from tagtide.operators.lookup import Lookup
from tagtide.operators.trends import count_daily_users, with_rolling_average
from tagtide.sources.scratch import materialize
from tagtide.sources.tables import TERM_SCHEMA

# Watchlists up to this size are evaluated term by term against each post; larger ones use an index.
MAX_INLINE_TERMS = 200
# Length of the search text suffix (the anchor) used as the index's join key.
ANCHOR_LENGTH = 5


def _matches_term(term: Column) -> Column:
    return (
        term["country"].isNull() | is_from_country(term["country"])
    ) & text_contains(term["needle"])


def _match_inline(
    posts: DataFrame, terms: list[Row], columns: tuple[str, ...]
) -> DataFrame:
    term_array = F.from_json(
        F.lit(json.dumps([term.asDict() for term in terms])),
        f"array<struct<{TERM_SCHEMA}>>",
    )
    return posts.select(
        F.explode(F.filter(term_array, _matches_term)["term_id"]).alias("term_id"),
        *columns,
    )


def _match_indexed(
    posts: DataFrame, terms: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    index = terms.select(
        F.right("needle", F.lit(ANCHOR_LENGTH)).alias("anchor"),
        F.struct("*").alias("term"),
    )
    anchor_lengths = index.agg(F.collect_set(F.length("anchor"))).first()[0]
    ngrams = (
        F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
        for length in anchor_lengths
    )
    anchor = F.explode(F.array_distinct(F.concat(*ngrams))).alias("anchor")
    anchor_lookup = Lookup.measure(index, "anchor")
    if anchor_lookup.fits_broadcast or posts.isStreaming:
        # A stream can't be counted up front, so use anchors shared by many terms as a proxy for hot keys.
        candidates = anchor_lookup.salted_for(index).attach(
            posts.withColumn("anchor", anchor), "term"
        )
    else:
        # Join on anchors with only the materialized post's row ID, so the post text is shuffled just once.
        required_columns = dict.fromkeys(
            ["text", "country_code", "place_type", *columns]
        )
        posts_with_id = materialize(
            posts.select(
                *required_columns, F.monotonically_increasing_id().alias("row_no")
            )
        )
        probes = posts_with_id.select("row_no", anchor)
        candidates = (
            anchor_lookup.salted_for(probes)
            .attach(probes, "term")
            .join(posts_with_id, "row_no")
        )
    return candidates.filter(_matches_term(F.col("term"))).select(
        "term.term_id", *columns
    )


def match_terms(
    posts: DataFrame,
    terms: DataFrame,
    *columns: str,
    inline_terms: int = MAX_INLINE_TERMS,
) -> DataFrame:
    """Return ``term_id`` and ``columns`` for each matching post and term pair. Supports streaming input.

    A term matches if the post text contains its ``needle`` as a literal substring and its ``country`` is
    null or matches the post's. A small watchlist is inlined in the query plan and needs no join. A large
    one is joined on character n-grams of the text, so each post is compared only with candidate terms.
    """
    valid_terms = terms.filter(all_not_null("needle")).select(
        "term_id", "needle", "country"
    )
    term_rows = valid_terms.take(inline_terms + 1)
    if len(term_rows) <= inline_terms:
        return _match_inline(posts, term_rows, columns)
    return _match_indexed(posts, valid_terms, columns)


def compute_watchlist_trends(
    posts: DataFrame, terms: DataFrame, preceding: int = defaults.PRECEDING_ROWS
) -> DataFrame:
    """Compute daily distinct accounts and their rolling average per term in a single scan of the posts."""
    daily = count_daily_users(
        match_terms(posts, terms, "created_at", "screen_name"), "term_id"
    )
    return with_rolling_average(daily, "term_id", preceding=preceding)
