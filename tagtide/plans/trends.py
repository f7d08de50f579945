"""Daily time series queries over the archive: tag trend variants and per-hashtag series."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.jobs.exports import export_tag_trends
from tagtide.operators import tag_series, trends, watchlist
from tagtide.plans.sql_views import (
    ROLLING_WINDOW_SPEC,
    US_PREDICATE,
    POSTS_CTES,
    TERM_MATCH_PREDICATE,
)
from tagtide.sources.scratch import create_scratch_folder
from tagtide.sources.tables import load_posts, load_terms

LOCAL_ZONE = "America/New_York"

_TAG_DAYS_CTE = f"""{POSTS_CTES},
visit AS (SELECT DISTINCT tag, day, screen_name FROM post_tag WHERE day IS NOT NULL AND screen_name IS NOT NULL),
tag_day AS (SELECT tag, day, count(*) AS user_count FROM visit GROUP BY ALL)"""


def daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct accounts per day: overall, in the US, and in the US using the tracked tag."""
    return trends.compute_daily_volume(load_posts(spark, data_dir))


DAILY_USERS_SQL = f"""{POSTS_CTES}
SELECT day, count(*) AS post_count, count(DISTINCT screen_name) AS user_count,
    count(DISTINCT screen_name) FILTER ({US_PREDICATE}) AS country_users,
    count(DISTINCT screen_name) FILTER ({US_PREDICATE} AND contains(text, '#Vote')) AS tag_users,
    tag_users / nullif(country_users, 0) AS tag_share
FROM p GROUP BY day"""


def tag_trend_calendar_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tag trend and distinct accounts over a window of seven calendar days, zero-filling missing days."""
    return trends.compute_calendar_trend(
        trends.matching_posts(load_posts(spark, data_dir))
    )


TAG_TREND_CALENDAR_WEEK_SQL = f"""{POSTS_CTES},
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM hit)
SELECT day, user_count, avg(user_count) OVER (ORDER BY day ROWS 6 PRECEDING) AS rolling_average, week_users FROM (
    SELECT c.day, count(DISTINCT screen_name) FILTER (hit.day = c.day) AS user_count,
        count(DISTINCT screen_name) AS week_users
    FROM calendar c LEFT JOIN hit ON hit.day BETWEEN c.day - 6 AND c.day GROUP BY c.day)"""


def tag_trend_local_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tag trend by New York local date, so that evenings aren't split at UTC midnight."""
    return trends.compute_local_day_trend(
        trends.matching_posts(load_posts(spark, data_dir)), LOCAL_ZONE
    )


TAG_TREND_LOCAL_DAYS_SQL = f"""{POSTS_CTES}
SELECT day, timezone('UTC', timezone('{LOCAL_ZONE}', day::TIMESTAMP)) AS starts_at, user_count,
    avg(user_count) OVER ({ROLLING_WINDOW_SPEC}) AS rolling_average
FROM (
    SELECT timezone('{LOCAL_ZONE}', timezone('UTC', created_at))::DATE AS day,
        count(DISTINCT screen_name) AS user_count
    FROM hit WHERE created_at IS NOT NULL GROUP BY 1)"""


def tag_trend_carried_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tag trend, forward-filling each account's last known country for posts with no location."""
    return trends.compute_forward_filled_country_trend(load_posts(spark, data_dir))


TAG_TREND_CARRIED_COUNTRY_SQL = f"""{POSTS_CTES},
own AS (
    SELECT *, if(place_type = 'US', 'US', country_code) AS own_country
    FROM p WHERE created_at IS NOT NULL AND screen_name IS NOT NULL),
known AS (
    SELECT screen_name, created_at, min(own_country) AS country FROM own WHERE own_country IS NOT NULL GROUP BY ALL)
SELECT *, avg(user_count) OVER ({ROLLING_WINDOW_SPEC}) AS rolling_average FROM (
    SELECT day, count(DISTINCT screen_name) AS user_count,
        count(DISTINCT screen_name) FILTER (own_country = 'US') AS located_users
    FROM own ASOF LEFT JOIN known USING (screen_name, created_at)
    WHERE coalesce(own_country, country) = 'US' AND contains(text, '#Vote') GROUP BY day)"""


def watchlist_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily trend for each watchlist term."""
    return watchlist.compute_watchlist_trends(
        load_posts(spark, data_dir), load_terms(spark, data_dir)
    )


WATCHLIST_TRENDS_SQL = f"""{POSTS_CTES}
SELECT *, avg(user_count) OVER (PARTITION BY term_id {ROLLING_WINDOW_SPEC}) AS rolling_average FROM (
    SELECT term_id, day, count(DISTINCT screen_name) AS user_count
    FROM p JOIN watch_terms ON {TERM_MATCH_PREDICATE} GROUP BY ALL)"""


def all_tag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the daily trend for each hashtag and country."""
    return export_tag_trends(load_posts(spark, data_dir), create_scratch_folder(spark))


ALL_TAG_TRENDS_SQL = f"""{POSTS_CTES}
SELECT *, avg(user_count) OVER (PARTITION BY tag, country_code {ROLLING_WINDOW_SPEC}) AS rolling_average FROM (
    SELECT tag, country_code, day, count(DISTINCT screen_name) AS user_count
    FROM post_tag WHERE day IS NOT NULL AND country_code IS NOT NULL GROUP BY ALL)"""


def tag_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each hashtag's first account, peak day and active period."""
    return tag_series.summarize_tag_lifecycle(load_posts(spark, data_dir))


TAG_LIFECYCLE_SQL = f"""{POSTS_CTES}
SELECT tag, min(created_at) AS first_at, max(created_at) AS last_at,
    first(screen_name ORDER BY created_at, screen_name NULLS LAST) AS first_account,
    count(DISTINCT day)::INT AS active_days, first(day ORDER BY day_posts DESC, day) AS peak_day,
    max(day_posts) AS peak_posts
FROM (SELECT *, count(*) OVER (PARTITION BY tag, day) AS day_posts FROM post_tag WHERE day IS NOT NULL)
GROUP BY tag"""


def tag_adoption_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hashtag's new and returning users per day."""
    return tag_series.compute_adoption_curve(load_posts(spark, data_dir))


TAG_ADOPTION_CURVE_SQL = f"""{_TAG_DAYS_CTE}
SELECT *, sum(new_users) OVER (PARTITION BY tag ORDER BY day)::BIGINT AS total_users FROM (
    SELECT tag, day, count(*) FILTER (day = first_day) AS new_users,
        count(*) FILTER (day > first_day) AS returning_users
    FROM (SELECT *, min(day) OVER (PARTITION BY tag, screen_name) AS first_day FROM visit) GROUP BY ALL)"""


def daily_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 hashtags by distinct accounts, with the previous day's rank."""
    return tag_series.rank_daily_top_tags(load_posts(spark, data_dir))


DAILY_TOP_TAGS_SQL = f"""{_TAG_DAYS_CTE},
chart AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY user_count DESC, tag)::INT AS rank FROM tag_day)
SELECT c.day, c.rank, c.tag, c.user_count, eve.rank AS previous_rank
FROM chart c LEFT JOIN chart eve ON c.tag = eve.tag AND c.day = eve.day + 1 WHERE c.rank <= 20"""


def tag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a hashtag's account count spikes above its trailing seven-day baseline."""
    return tag_series.detect_bursts(load_posts(spark, data_dir))


TAG_BURSTS_SQL = f"""{_TAG_DAYS_CTE}
SELECT tag, day, user_count, earlier / 7 AS baseline, (user_count + 1) / (baseline + 1) AS burst_score FROM (
    SELECT t.tag, t.day, t.user_count, coalesce(sum(e.user_count), 0) AS earlier
    FROM tag_day t LEFT JOIN tag_day e ON t.tag = e.tag AND e.day BETWEEN t.day - 7 AND t.day - 1 GROUP BY ALL)
WHERE user_count >= 5 AND user_count * 7 >= earlier * 3
    AND day >= (SELECT min(day) + 7 FROM p WHERE screen_name IS NOT NULL)"""


def tag_trend_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily user counts for the 500 most used popular hashtags."""
    return tag_series.compute_trend_correlations(load_posts(spark, data_dir))


TAG_TREND_CORRELATION_SQL = f"""{_TAG_DAYS_CTE},
top AS (SELECT tag FROM popular ORDER BY tag_count DESC, tag DESC LIMIT 500),
series AS (
    SELECT tag, day, if(day IS NULL, NULL, coalesce(user_count, 0)) AS users
    FROM top CROSS JOIN (SELECT DISTINCT day FROM p) LEFT JOIN tag_day USING (tag, day))
SELECT a.tag AS tag_a, b.tag AS tag_b, round(nullif(corr(a.users, b.users), 'NaN'), 9) AS correlation,
    count(*) FILTER (a.users > 0 AND b.users > 0)::INT AS shared_days
FROM series a JOIN series b ON a.day IS NOT DISTINCT FROM b.day AND a.tag < b.tag GROUP BY ALL"""
