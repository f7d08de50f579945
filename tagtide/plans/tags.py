"""Hashtag queries over the archive: usage counts, audience metrics and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.jobs.exports import export_tag_usage
from tagtide.operators import (
    baskets,
    hashtags,
    itemsets,
    related,
    spelling,
    tag_profiles,
)
from tagtide.plans.sql_views import POSTS_CTES, TRAILING_PUNCTUATION, lower_case
from tagtide.sources.scratch import create_scratch_folder
from tagtide.sources.tables import load_posts


def explode_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hashtag occurrence, with its post and its position in the text."""
    return hashtags.extract_hashtag_occurrences(
        load_posts(spark, data_dir), "post_id", "created_at", "screen_name"
    )


EXPLODE_HASHTAGS_SQL = f"{POSTS_CTES} SELECT post_id, created_at, screen_name, position, tag, bare FROM tag_use"


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return each hashtag's occurrence, bare occurrence, post and account counts."""
    return export_tag_usage(load_posts(spark, data_dir), create_scratch_folder(spark))


TAG_COUNTS_SQL = f"""{POSTS_CTES}
SELECT tag, count(*) AS tag_count, count(*) FILTER (bare) AS bare_count, count(DISTINCT row_no) AS post_count,
    count(DISTINCT screen_name) AS account_count
FROM tag_use GROUP BY tag"""


def post_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each post's bare popular hashtags into an array, in text order."""
    baskets_df = baskets.build_popular_baskets(load_posts(spark, data_dir), "post_id")
    return baskets_df.withColumn("basket_size", F.array_size("tags"))


POST_BASKETS_SQL = f"""{POSTS_CTES}
SELECT post_id, list(tag ORDER BY position) AS tags, count(*)::INT AS basket_size
FROM tag_use JOIN popular USING (tag) WHERE bare GROUP BY row_no, post_id"""


def tag_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtags whose count is split across multiple case variants."""
    return hashtags.find_case_variants(hashtags.count_tags(load_posts(spark, data_dir)))


TAG_CASE_VARIANTS_SQL = f"""{POSTS_CTES}
SELECT {lower_case("tag")} AS folded, list(tag ORDER BY tag) AS spellings, sum(tag_count)::BIGINT AS total_count,
    first(tag ORDER BY tag_count DESC, tag) AS main_tag, max(tag_count) AS main_count
FROM counts GROUP BY folded HAVING count(*) > 1"""


def popularity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of hashtags and the share of occurrences retained at each popularity threshold."""
    return hashtags.summarize_thresholds(
        hashtags.count_tags(load_posts(spark, data_dir))
    )


POPULARITY_THRESHOLDS_SQL = f"""{POSTS_CTES}
SELECT (10 ** zeros)::BIGINT AS min_count, count(*) AS tag_total, sum(tag_count)::BIGINT AS occurrences,
    sum(tag_count) / (SELECT count(*) FROM tag_use) AS share
FROM counts JOIN range(19) powers(zeros) ON tag_count >= 10 ** zeros GROUP BY zeros"""


def related_tag_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in each popular hashtag's co-occurring tags."""
    return related.compute_cooccurrence_drift(load_posts(spark, data_dir))


RELATED_TAG_DRIFT_SQL = f"""{POSTS_CTES},
company AS (
    SELECT a.tag, a.week, list(DISTINCT b.tag) AS tags
    FROM post_tag a JOIN popular USING (tag) JOIN post_tag b USING (row_no) GROUP BY ALL),
change AS (
    SELECT now.tag, now.week, len(list_intersect(now.tags, earlier.tags)) - 1 AS kept,
        len(now.tags) - 1 - kept AS gained, len(earlier.tags) - 1 - kept AS lost
    FROM company now JOIN company earlier ON now.tag = earlier.tag AND now.week = earlier.week + 7)
SELECT *, kept / nullif(kept + gained + lost, 0) AS stability FROM change"""


def country_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top 20 hashtags by distinct accounts, with their lift over the all-country rate."""
    return tag_profiles.rank_tags_by_country(load_posts(spark, data_dir))


COUNTRY_TOP_TAGS_SQL = f"""{POSTS_CTES},
placed AS (SELECT DISTINCT country_code, screen_name FROM p WHERE country_code IS NOT NULL),
used AS (FROM post_tag WHERE country_code IS NOT NULL AND screen_name IS NOT NULL)
SELECT country_code, row_number() OVER (PARTITION BY country_code ORDER BY account_count DESC, tag)::INT AS rank,
    tag, account_count,
    (account_count / in_country) / (with_tag / (SELECT count(DISTINCT screen_name) FROM placed)) AS lift
FROM (SELECT country_code, tag, count(DISTINCT screen_name) AS account_count FROM used GROUP BY ALL)
JOIN (SELECT country_code, count(screen_name) AS in_country FROM placed GROUP BY ALL) USING (country_code)
JOIN (SELECT tag, count(DISTINCT screen_name) AS with_tag FROM used GROUP BY ALL) USING (tag)
QUALIFY rank <= 20"""


def tag_country_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by when each hashtag reached three accounts there, with the lag behind the first country."""
    return tag_profiles.compute_country_spread(load_posts(spark, data_dir))


TAG_COUNTRY_SPREAD_SQL = f"""{POSTS_CTES},
adoption AS (
    SELECT tag, country_code, screen_name, min(created_at) AS first_use FROM post_tag
    WHERE screen_name IS NOT NULL AND created_at IS NOT NULL AND country_code SIMILAR TO '[A-Z][A-Z]' GROUP BY ALL),
arrival AS (
    SELECT tag, country_code, list(first_use ORDER BY first_use)[3] AS reached_at
    FROM adoption GROUP BY ALL HAVING count(*) >= 3)
SELECT tag, row_number() OVER w::INT AS rank, country_code, reached_at,
    date_diff('second', min(reached_at) OVER w, reached_at) / 3600 AS hours_behind
FROM arrival WINDOW w AS (PARTITION BY tag ORDER BY reached_at, country_code)"""


def tag_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's potential reach and its top account's share of uses, which exposes inflated counts."""
    return tag_profiles.summarize_tag_audience(load_posts(spark, data_dir))


TAG_AUDIENCE_SQL = f"""{POSTS_CTES},
latest AS (
    SELECT screen_name, last(followers_count ORDER BY created_at NULLS FIRST, followers_count) AS followers
    FROM p WHERE followers_count IS NOT NULL GROUP BY screen_name),
used AS (SELECT tag, screen_name, count(*) AS uses FROM tag_use WHERE screen_name IS NOT NULL GROUP BY ALL)
SELECT tag, count(*) AS account_count, sum(coalesce(followers, 0))::BIGINT AS reach,
    first(screen_name ORDER BY uses DESC, screen_name) AS top_account, max(uses) / sum(uses) AS top_share
FROM used LEFT JOIN latest USING (screen_name) GROUP BY tag"""


def tag_context_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 co-occurring words for each popular hashtag, ranked by Jaccard similarity."""
    return tag_profiles.rank_context_words(load_posts(spark, data_dir))


TAG_CONTEXT_WORDS_SQL = f"""{POSTS_CTES},
post_word AS (
    SELECT DISTINCT row_no, {lower_case(f"regexp_replace(token, '{TRAILING_PUNCTUATION}', '')")} AS word
    FROM token WHERE NOT regexp_matches(token, '^([#@]|https?://)') AND word <> ''),
together AS (
    SELECT tag, word, count(*) AS shared_posts
    FROM post_tag JOIN popular USING (tag) JOIN post_word USING (row_no) GROUP BY ALL),
weighted AS (
    SELECT *, shared_posts / (tag_posts + word_posts - shared_posts) AS weight
    FROM together JOIN counts USING (tag)
    JOIN (SELECT word, count(*) AS word_posts FROM post_word GROUP BY word) USING (word))
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY weight DESC, word)::INT AS rank, word, shared_posts, weight
FROM weighted QUALIFY rank <= 20"""


def tag_usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and accounts by popular hashtag, country and week, with all subtotals."""
    return tag_profiles.build_usage_cube(load_posts(spark, data_dir))


TAG_USAGE_CUBE_SQL = f"""{POSTS_CTES}
SELECT tag, country_code, week, grouping(tag) = 1 AS all_tags, grouping(country_code) = 1 AS all_countries,
    grouping(week) = 1 AS all_weeks, count(DISTINCT row_no) AS post_count,
    count(DISTINCT screen_name) AS account_count
FROM post_tag JOIN popular USING (tag) GROUP BY CUBE (tag, country_code, week) HAVING count(*) > 0"""

_FREQUENT_ITEMSETS_CTE = f"""{POSTS_CTES},
tagged AS (SELECT count(DISTINCT row_no) AS total FROM post_tag),
holding AS (
    SELECT row_no, [tag] AS members, count(*) OVER (PARTITION BY tag) AS support
    FROM post_tag, tagged QUALIFY support >= greatest(5, total / 1000)
    UNION ALL
    SELECT row_no, list_append(members, tag), count(*) OVER (PARTITION BY members, tag) AS larger_support
    FROM holding JOIN post_tag USING (row_no), tagged WHERE tag > members[-1] AND len(members) < 4
    QUALIFY larger_support >= greatest(5, total / 1000)),
tag_set AS (SELECT DISTINCT members, support FROM holding)"""


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two to four hashtags."""
    return itemsets.filter_multi_tag_sets(
        itemsets.mine_tag_sets(load_posts(spark, data_dir))
    )


FREQUENT_TAG_SETS_SQL = f"""{_FREQUENT_ITEMSETS_CTE}
SELECT array_to_string(members, ' ') AS tags, len(members)::INT AS set_size, support
FROM tag_set WHERE len(members) > 1"""


def tag_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive association rules between hashtags, with their support, confidence and lift."""
    return itemsets.derive_association_rules(
        itemsets.mine_tag_sets(load_posts(spark, data_dir))
    )


TAG_ASSOCIATION_RULES_SQL = f"""{_FREQUENT_ITEMSETS_CTE}
SELECT array_to_string(a.members, ' ') AS antecedent, consequent, s.support, s.support / a.support AS confidence,
    confidence * total / c.support AS lift
FROM (SELECT *, unnest(members) AS consequent FROM tag_set) s
JOIN tag_set a ON a.members = list_filter(s.members, lambda member: member <> consequent)
JOIN tag_set c ON c.members = [consequent], tagged
WHERE confidence >= 0.5"""


def post_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-post pairs of popular hashtags that the report's related-tag lists are built from."""
    return baskets.build_post_tag_pairs(load_posts(spark, data_dir))


POST_TAG_PAIRS_SQL = f"""{POSTS_CTES}
SELECT post_id, a.tag, b.tag AS other FROM bare_popular a JOIN bare_popular b USING (row_no) JOIN p USING (row_no)"""


def tag_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each likely misspelled hashtag to a much more frequent one within edit distance 1."""
    return spelling.find_misspellings(hashtags.count_tags(load_posts(spark, data_dir)))


TAG_MISSPELLINGS_SQL = f"""{POSTS_CTES}
SELECT a.tag, a.tag_count, b.tag AS likely_tag, b.tag_count AS likely_count
FROM counts a JOIN counts b ON b.tag_count >= 10 * a.tag_count AND length(b.tag) >= 5
WHERE abs(length(a.tag) - length(b.tag)) <= 1 AND (a.tag[:2] = b.tag[:2] OR a.tag[-2:] = b.tag[-2:])
    AND list_bool_or(list_transform(range(length(b.tag) + 1), lambda i: a.tag[:i] = b.tag[:i] AND (
        a.tag[i + 2:] IN (b.tag[i + 1:], b.tag[i + 2:]) OR a.tag[i + 1:] = b.tag[i + 2:])))
QUALIFY row_number() OVER (PARTITION BY a.tag ORDER BY b.tag_count DESC, b.tag) = 1"""
