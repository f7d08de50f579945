"""Shared CTEs for the plans' reference SQL, built as one ``WITH`` clause per source.

The SQL favors readability over performance and is not intended for large datasets.

``p``         posts with a row number and UTC ``created_at``, ``day`` and ``week``
``token``     one row per token per post        ``tag_use``   one row per tag occurrence
``post_tag``  distinct tags per post            ``counts``    occurrences per tag
``popular``   tags with 1,000+ occurrences      ``report``    hashtag report without the top-N limit
``link``      tag pairs in three or more posts  ``edge``      ``link`` pairs in both directions
``hit``       posts matching the trend filter   ``trend``     daily user counts and rolling average
``activity``  post count per account            ``gain``      verified accounts' first and last follower counts
``reading``   posts with a non-null screen name, timestamp and follower count
"""

TRAILING_PUNCTUATION = r"(?:[!-/:-@\[-^`{-~]|[^\P{P}_\x{10000}-\x{10FFFF}])+$"
TOKENS = r"regexp_extract_all(text, '[^ \t\n\r\f]+')"
ROLLING_WINDOW_SPEC = "ORDER BY day NULLS FIRST ROWS 7 PRECEDING"
POST_FIELDS = (
    "created_at, screen_name, text, verified, followers_count, country_code, place_type"
)
US_PREDICATE = "(country_code = 'US' OR place_type = 'US')"
TERM_MATCH_PREDICATE = "contains(text, needle) AND (country IS NULL OR country IN (country_code, place_type))"

_ISO_TIME_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
)
_ZONED_TIME_PATTERN = r".{16,}(Z|[+-][\d:]+)"


def lower_case(expression: str) -> str:
    """Return SQL for full Unicode lowercasing, which differs from DuckDB's ``lower`` for dotted I and final sigma."""
    dotted_i_expr = f"replace({expression}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_expr}, '(\pL)Σ($|\PL)', '\1ς\2', 'g'))"


def _build_raw_line_ctes(
    post_expr: str = "o", time_expr: str = "o ->> 'created_at'"
) -> str:
    return rf"""
line_json AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(line) THEN line ELSE list_filter(
        list_transform(list_filter(range(1, length(line) + 1), lambda i: line[i] IN ('}}', ']')), lambda i: line[:i]),
        lambda head: json_valid(head))[1] END AS value
    FROM post_lines),
line_objects AS MATERIALIZED (
    SELECT shard, line_id, trim(line, ' ' || chr(9)) = '' AS blank, CASE
        WHEN json_type(value) = 'OBJECT' THEN [value::JSON]
        WHEN json_type(value) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(value, '$[*]'))
            THEN json_extract(value, '$[*]') END AS objects
    FROM line_json),
object AS MATERIALIZED (
    SELECT row_number() OVER () AS object_no, *, {time_expr} AS raw_time, o ->> 'followers_count' AS raw_count
    FROM (SELECT shard, line_id, {post_expr} AS o FROM (SELECT *, unnest(objects) AS o FROM line_objects))),
parsed AS (
    SELECT shard, line_id, raw_time, raw_count,
        CASE WHEN NOT regexp_full_match(raw_time, '{_ISO_TIME_PATTERN}') THEN NULL
             WHEN regexp_full_match(raw_time, '{_ZONED_TIME_PATTERN}') THEN try_cast(raw_time AS TIMESTAMPTZ)
             ELSE timezone('UTC', try_cast(raw_time AS TIMESTAMP)) END AS created_at,
        o ->> 'screen_name' AS screen_name,
        o ->> 'text' AS text,
        lower(o ->> 'verified') = 'true' AS verified,
        CASE WHEN regexp_full_match(raw_count, '[+-]?\d+') THEN try_cast(raw_count AS BIGINT) END AS followers_count,
        o ->> 'country_code' AS country_code,
        o ->> 'place_type' AS place_type,
        if(json_type(o, '$.quoted.screen_name') = 'VARCHAR', o ->> '$.quoted.screen_name', NULL) AS quoted_name
    FROM object),"""


# Lowercase the object's keys and reverse its entries, since lookups return the first occurrence of a duplicate key.
_NORMALIZED_KEYS_EXPR = """('{' || array_to_string(list_reverse(list_transform(
    list_zip(json_keys(o), json_extract(o, '$.*')),
    lambda entry: to_json(lower(entry[1])) || ':' || coalesce(entry[2], 'null'))), ',') || '}')::JSON"""
_NORMALIZED_TIME_EXPR = """coalesce(
    strftime(timezone('UTC', try_strptime(o ->> 'created_at', '%a %b %d %H:%M:%S %z %Y')), '%Y-%m-%d %H:%M:%S'),
    o ->> 'created_at')"""

_NUMBERED_SHARDS = """(
    SELECT * FROM (
        SELECT * FROM parsed UNION ALL BY NAME SELECT shard FROM line_objects WHERE objects IS NULL AND NOT blank)
    WHERE shard BETWEEN 0 AND 30)"""


def _build_ctes(source: str, upstream_ctes: str = "") -> str:
    return f"""WITH RECURSIVE {upstream_ctes}
p AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *, created_at::DATE AS day, date_trunc('week', created_at)::DATE AS week
    FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM {source})),
token AS (
    SELECT * EXCLUDE (tokens), unnest(tokens) AS token, generate_subscripts(tokens, 1)::INT AS position
    FROM (SELECT * EXCLUDE (text), {TOKENS} AS tokens FROM p)),
tag_use AS MATERIALIZED (
    SELECT *, token = '#' || tag AS bare
    FROM (SELECT *, regexp_replace(token[2:], '{TRAILING_PUNCTUATION}', '') AS tag FROM token WHERE token LIKE '#%')
    WHERE tag <> ''),
post_tag AS (SELECT DISTINCT * EXCLUDE (token, position, bare) FROM tag_use),
counts AS (SELECT tag, count(*) AS tag_count, count(DISTINCT row_no) AS tag_posts FROM tag_use GROUP BY tag),
popular AS (SELECT tag, tag_count FROM counts WHERE tag_count >= 1000),
bare_popular AS (SELECT DISTINCT row_no, tag, tag_count FROM tag_use JOIN popular USING (tag) WHERE bare),
report AS (
    SELECT row_number() OVER (ORDER BY a.tag_count DESC, a.tag DESC)::INT AS rank, a.tag, a.tag_count,
        list(DISTINCT b.tag ORDER BY b.tag) AS related
    FROM bare_popular a JOIN bare_popular b USING (row_no) GROUP BY a.tag, a.tag_count),
link AS MATERIALIZED (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared_posts
    FROM post_tag a JOIN post_tag b ON a.row_no = b.row_no AND a.tag < b.tag GROUP BY ALL HAVING count(*) >= 3),
edge AS (
    SELECT tag_a AS tag, tag_b AS neighbour, shared_posts FROM link
    UNION ALL SELECT tag_b, tag_a, shared_posts FROM link),
hit AS (SELECT * FROM p WHERE contains(text, '#Vote') AND {US_PREDICATE}),
trend AS (
    SELECT *, avg(user_count) OVER ({ROLLING_WINDOW_SPEC}) AS rolling_average
    FROM (SELECT day, count(DISTINCT screen_name) AS user_count FROM hit GROUP BY day)),
activity AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, screen_name NULLS FIRST)::INT AS activity_rank,
        screen_name, count(*) AS post_count
    FROM p GROUP BY screen_name),
first_last AS (
    SELECT DISTINCT screen_name,
        first_value(created_at) OVER w AS first_at, first_value(followers_count) OVER w AS start_count,
        last_value(created_at) OVER w AS last_at, last_value(followers_count) OVER w AS end_count
    FROM p WHERE verified AND screen_name IS NOT NULL
    WINDOW w AS (PARTITION BY screen_name ORDER BY created_at NULLS FIRST, followers_count NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
gain AS (
    SELECT *, end_count - start_count AS followers_gained,
        row_number() OVER (ORDER BY end_count - start_count DESC NULLS LAST, screen_name)::INT AS gain_rank
    FROM first_last),
reading AS (
    SELECT * FROM p WHERE screen_name IS NOT NULL AND created_at IS NOT NULL AND followers_count IS NOT NULL)
"""


POSTS_CTES = _build_ctes("posts")
FEED_CTES = _build_ctes("post_feed")
POSTS_AND_FEED_CTES = _build_ctes(
    "(SELECT * FROM posts UNION ALL BY NAME SELECT * FROM post_feed)"
)
# LINES_CTES drops malformed lines from the full raw corpus; SHARDS_CTES keeps them as nulls in the first 31 shards.
LINES_CTES = _build_ctes("parsed", _build_raw_line_ctes())
SHARDS_CTES = _build_ctes(_NUMBERED_SHARDS, _build_raw_line_ctes())
# The raw corpus parsed with case-insensitive keys and support for timestamps that use month names.
REPAIRED_LINES_CTES = _build_ctes(
    "parsed", _build_raw_line_ctes(_NORMALIZED_KEYS_EXPR, _NORMALIZED_TIME_EXPR)
)

MENTIONS_SUBQUERY = f"""(
    SELECT DISTINCT row_no, screen_name, created_at, regexp_replace(token[2:], '{TRAILING_PUNCTUATION}', '') AS target
    FROM token WHERE token LIKE '@%' AND target NOT IN ('', screen_name))"""
REPORT_TOP_TAGS_SELECT = "SELECT rank, tag, tag_count, array_to_string(related, ' ') AS related FROM report WHERE rank <= 500"
GROWTH_RANKING_SELECT = """
SELECT gain_rank AS rank, screen_name, followers_gained, (activity_rank <= 1000)::INT AS is_active
FROM gain JOIN activity USING (screen_name) WHERE gain_rank <= 1000"""
