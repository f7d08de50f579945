"""Plans for account activity, follower growth and account similarity."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import account_pairs, accounts, followers, growth, mentions
from tagtide.plans.sql_views import MENTIONS_SUBQUERY, POSTS_CTES
from tagtide.sources.tables import load_posts


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 accounts by post count."""
    return accounts.build_activity_ranking(load_posts(spark, data_dir))


TOP_ACTIVE_USERS_SQL = f"""{POSTS_CTES}
SELECT activity_rank AS rank, screen_name, post_count, post_count / (SELECT count(*) FROM p) AS post_share
FROM activity WHERE activity_rank <= 1000"""


def follower_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each verified account's first and last follower observations and the gain between them."""
    summaries = growth.summarize_accounts(
        growth.verified_posts(load_posts(spark, data_dir))
    )
    return growth.filter_verified_gains(summaries).drop("post_count")


FOLLOWER_FIRST_LAST_SQL = f"{POSTS_CTES} SELECT * EXCLUDE (gain_rank) FROM gain"


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's activity metrics and its most frequent hashtag and country."""
    return accounts.build_account_profiles(load_posts(spark, data_dir))


ACCOUNT_PROFILES_SQL = f"""{POSTS_CTES},
totals AS (
    SELECT screen_name, count(*) AS post_count, count(DISTINCT day)::INT AS active_days,
        coalesce(bool_or(verified), false) AS ever_verified
    FROM p WHERE screen_name IS NOT NULL GROUP BY screen_name),
run AS (
    SELECT screen_name, day - row_number() OVER (PARTITION BY screen_name ORDER BY day)::INT AS anchor
    FROM (SELECT DISTINCT screen_name, day FROM p WHERE day IS NOT NULL)),
streak AS (
    SELECT screen_name, max(n) AS days FROM (SELECT screen_name, anchor, count(*) AS n FROM run GROUP BY ALL)
    GROUP BY ALL),
favourite AS (
    SELECT screen_name, count(*) AS tags, first(tag ORDER BY n DESC, tag) AS top_tag
    FROM (SELECT screen_name, tag, count(*) AS n FROM tag_use GROUP BY ALL) GROUP BY ALL),
home AS (
    SELECT screen_name, first(country_code ORDER BY n DESC, country_code) AS main_country
    FROM (SELECT screen_name, country_code, count(country_code) AS n FROM p GROUP BY ALL) GROUP BY ALL)
SELECT screen_name, post_count, active_days, coalesce(days, 0)::INT AS longest_streak, ever_verified,
    coalesce(tags, 0) AS distinct_tags, top_tag, main_country
FROM totals LEFT JOIN streak USING (screen_name) LEFT JOIN favourite USING (screen_name)
LEFT JOIN home USING (screen_name)"""


def daily_follower_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled daily series of follower counts for each verified account."""
    return followers.build_daily_series(load_posts(spark, data_dir))


DAILY_FOLLOWER_SERIES_SQL = f"""{POSTS_CTES},
closing AS (
    SELECT screen_name, day, last(followers_count ORDER BY created_at, followers_count) AS followers
    FROM reading WHERE verified GROUP BY ALL),
calendar AS (
    SELECT screen_name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM closing GROUP BY screen_name)
SELECT d.screen_name, d.day, followers, d.day = c.day AS observed,
    followers - lag(followers) OVER (PARTITION BY d.screen_name ORDER BY d.day) AS daily_change
FROM calendar d ASOF JOIN closing c ON d.screen_name = c.screen_name AND d.day >= c.day"""


def weekly_follower_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 100 follower gainers and losers among verified accounts."""
    return followers.rank_weekly_movers(load_posts(spark, data_dir))


WEEKLY_FOLLOWER_MOVERS_SQL = f"""{POSTS_CTES},
weekly AS (
    SELECT week, screen_name, list(followers_count ORDER BY created_at, followers_count) AS seen
    FROM reading WHERE verified GROUP BY ALL),
move AS (SELECT *, seen[-1] - seen[1] AS change, if(change > 0, 'up', 'down') AS direction FROM weekly)
SELECT week, direction,
    row_number() OVER (PARTITION BY week, direction ORDER BY abs(change) DESC, screen_name)::INT AS rank,
    screen_name, change AS followers_gained, if(seen[1] > 0, change / seen[1], NULL) AS growth_rate
FROM move WHERE change <> 0 QUALIFY rank <= 100"""


def follower_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sudden follower jumps and drops, which may indicate purchased followers or bad data."""
    return followers.detect_follower_jumps(load_posts(spark, data_dir))


FOLLOWER_JUMPS_SQL = f"""{POSTS_CTES}
SELECT *, followers_count - previous_count AS jump FROM (
    SELECT *, lag(created_at) OVER w AS previous_at, lag(followers_count) OVER w AS previous_count
    FROM (SELECT screen_name, created_at, max(followers_count) AS followers_count FROM reading GROUP BY ALL)
    WINDOW w AS (PARTITION BY screen_name ORDER BY created_at))
WHERE abs(jump) >= 100 AND abs(jump) * 5 >= abs(previous_count)"""


def steady_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 1,000 verified gainers using medians of three observations, robust to a single outlier."""
    return followers.rank_robust_gainers(load_posts(spark, data_dir))


STEADY_FOLLOWER_GROWTH_SQL = f"""{POSTS_CTES},
series AS (
    SELECT screen_name, list(followers ORDER BY created_at) AS seen
    FROM (SELECT screen_name, created_at, max(followers_count) AS followers FROM reading WHERE verified GROUP BY ALL)
    GROUP BY screen_name HAVING count(*) >= 6)
SELECT row_number() OVER (ORDER BY followers_gained DESC, screen_name)::INT AS rank, *
FROM (SELECT screen_name, list_sort(seen[-3:])[2] - list_sort(seen[:3])[2] AS followers_gained FROM series)
QUALIFY rank <= 1000"""


def activity_vs_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the follower gains of verified accounts by post count bucket."""
    return growth.summarize_gain_by_activity(load_posts(spark, data_dir))


ACTIVITY_VS_GROWTH_SQL = f"""{POSTS_CTES}
SELECT (2 ** floor(log2(post_count)))::BIGINT AS min_posts, count(*) AS account_count,
    avg(followers_gained) AS mean_gain, median(followers_gained) AS median_gain,
    avg((followers_gained > 0)::INT) AS gainer_share
FROM gain JOIN activity USING (screen_name) WHERE followers_gained IS NOT NULL GROUP BY min_posts"""


def top_gainer_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare popular hashtag usage between the top gainers and other verified accounts."""
    return growth.count_gainer_tag_users(load_posts(spark, data_dir))


TOP_GAINER_TAGS_SQL = f"""{POSTS_CTES}
SELECT *, gainer_users / (SELECT nullif(count(*), 0) FROM gain WHERE gain_rank <= 1000) AS gainer_share,
    other_users / (SELECT nullif(count(*), 0) FROM gain WHERE gain_rank > 1000) AS other_share
FROM (
    SELECT tag, count(DISTINCT screen_name) FILTER (gain_rank <= 1000) AS gainer_users,
        count(DISTINCT screen_name) FILTER (gain_rank > 1000) AS other_users
    FROM post_tag JOIN popular USING (tag) LEFT JOIN gain USING (screen_name) GROUP BY tag)"""


def follower_change_after_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize follower changes in the week after accounts first use each popular hashtag."""
    return followers.compute_change_after_adoption(load_posts(spark, data_dir))


FOLLOWER_CHANGE_AFTER_TAG_SQL = f"""{POSTS_CTES},
adoption AS (
    SELECT tag, screen_name, min(created_at) AS adopted_at FROM post_tag JOIN popular USING (tag) GROUP BY ALL),
outcome AS (
    SELECT tag,
        last(followers_count ORDER BY created_at, followers_count) FILTER (created_at > adopted_at)
        - last(followers_count ORDER BY created_at, followers_count) FILTER (created_at <= adopted_at) AS change
    FROM adoption JOIN reading USING (screen_name) WHERE created_at <= adopted_at + INTERVAL 168 HOUR
    GROUP BY tag, screen_name)
SELECT tag, count(*) AS account_count, avg(change) AS mean_change, median(change) AS median_change
FROM outcome WHERE change IS NOT NULL GROUP BY tag"""


def verification_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's verification status history as SCD Type 2 validity periods."""
    return accounts.build_verification_periods(load_posts(spark, data_dir))


VERIFICATION_HISTORY_SQL = f"""{POSTS_CTES},
instant AS (
    SELECT screen_name, created_at, bool_or(verified) AS status, count(*) AS n FROM p
    WHERE screen_name IS NOT NULL AND created_at IS NOT NULL AND verified IS NOT NULL GROUP BY ALL),
run AS (
    SELECT *, row_number() OVER (PARTITION BY screen_name ORDER BY created_at)
        - row_number() OVER (PARTITION BY screen_name, status ORDER BY created_at) AS run_no
    FROM instant)
SELECT screen_name, min(created_at) AS valid_from,
    lead(min(created_at)) OVER (PARTITION BY screen_name ORDER BY min(created_at)) AS valid_to,
    status AS verified, sum(n)::BIGINT AS post_count
FROM run GROUP BY screen_name, status, run_no"""


def account_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention, grouping accounts by the week of their first post."""
    return accounts.retention(load_posts(spark, data_dir))


ACCOUNT_RETENTION_SQL = f"""{POSTS_CTES},
seen AS (SELECT DISTINCT screen_name, week, 1 AS active FROM p WHERE screen_name IS NOT NULL AND week IS NOT NULL),
chance AS (
    SELECT screen_name, min(week) AS cohort_week,
        unnest(generate_series(min(week), (SELECT max(week) FROM seen), INTERVAL 7 DAY))::DATE AS week
    FROM seen GROUP BY screen_name)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, count(*) AS cohort_size,
    count(active) AS active_accounts, count(active) / count(*) AS retention
FROM chance LEFT JOIN seen USING (screen_name, week) GROUP BY ALL"""


def coordinated_account_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that post the same uncommon hashtags within a minute of each other."""
    return account_pairs.find_coordinated_pairs(load_posts(spark, data_dir))


COORDINATED_ACCOUNT_PAIRS_SQL = f"""{POSTS_CTES},
uncommon AS (SELECT tag, screen_name, created_at FROM post_tag ANTI JOIN popular USING (tag))
SELECT a.screen_name AS account_a, b.screen_name AS account_b, count(DISTINCT tag) AS shared_tags,
    min(least(a.created_at, b.created_at)) AS first_at, max(greatest(a.created_at, b.created_at)) AS last_at
FROM uncommon a JOIN uncommon b USING (tag)
WHERE a.screen_name < b.screen_name AND abs(epoch_us(a.created_at) - epoch_us(b.created_at)) <= 60000000
GROUP BY ALL HAVING shared_tags >= 3"""


def similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts whose sets of uncommon hashtags have a high Jaccard similarity."""
    return account_pairs.find_similar_pairs(load_posts(spark, data_dir))


SIMILAR_ACCOUNTS_SQL = f"""{POSTS_CTES},
uncommon AS (
    SELECT *, count(*) OVER (PARTITION BY screen_name) AS size
    FROM (SELECT DISTINCT tag, screen_name FROM post_tag ANTI JOIN popular USING (tag)) QUALIFY size >= 3)
SELECT a.screen_name AS account_a, b.screen_name AS account_b, count(*)::INT AS shared_tags,
    count(*) / (max(a.size + b.size) - count(*)) AS similarity
FROM uncommon a JOIN uncommon b USING (tag) WHERE a.screen_name < b.screen_name
GROUP BY ALL HAVING similarity >= 0.4::DOUBLE"""


def most_mentioned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank mentioned accounts by the number of distinct accounts mentioning them, with their follower gain."""
    return mentions.rank_most_mentioned(load_posts(spark, data_dir))


MOST_MENTIONED_ACCOUNTS_SQL = f"""{POSTS_CTES}
SELECT rank() OVER (ORDER BY mentioner_count DESC)::INT AS rank, mentioned.*, followers_gained
FROM (
    SELECT target AS screen_name, count(DISTINCT m.screen_name) AS mentioner_count, count(*) AS mention_posts
    FROM {MENTIONS_SUBQUERY} m GROUP BY target) mentioned
LEFT JOIN gain USING (screen_name)"""
