"""Intermediate results of the hashtag report, for tracing the lineage of a tag or a related-tag pair."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions import text
from tagtide.jobs.exports import export_tag_report
from tagtide.operators import baskets, hashtags, related
from tagtide.plans.sql_views import (
    LINES_CTES,
    POSTS_CTES,
    TOKENS,
    REPORT_TOP_TAGS_SELECT,
    TRAILING_PUNCTUATION,
)
from tagtide.sources import csv_reports
from tagtide.sources.json_lines import parse_line
from tagtide.sources.scratch import materialize, create_scratch_folder
from tagtide.sources.tables import load_lines, load_posts


def _write_counts(spark: SparkSession, data_dir: str) -> str:
    path = posixpath.join(create_scratch_folder(spark), "counts")
    csv_reports.write_tag_counts(popular_tags(spark, data_dir), path)
    return path


def _csv_field(expression: str) -> str:
    quoted = f"""'"' || replace({expression}, '"', '""') || '"'"""
    return f"""if(regexp_matches({expression}, '[",]'), {quoted}, {expression})"""


def line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text and screen name of each post in each raw line, filling nulls with empty strings."""
    posts = load_lines(spark, data_dir).select(
        "line_id", F.inline_outer(parse_line("line"))
    )
    return posts.select("line_id", "text", "screen_name").fillna("")


LINE_FIELDS_SQL = f"""{LINES_CTES}
SELECT line_id, coalesce(text, '') AS text, coalesce(screen_name, '') AS screen_name
FROM line_objects LEFT JOIN parsed USING (line_id)"""


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the text of each post."""
    return load_posts(spark, data_dir).select(
        "post_id", text.tokens("text").alias("tokens")
    )


POST_TOKENS_SQL = f"SELECT post_id, {TOKENS} AS tokens FROM posts"


def hashtag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token that starts with ``#``."""
    return load_posts(spark, data_dir).select(
        "post_id", F.explode(text.hashtag_tokens("text")).alias("token")
    )


HASHTAG_TOKENS_SQL = (
    f"{POSTS_CTES} SELECT post_id, token FROM token WHERE token LIKE '#%'"
)


def written_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the first ``#`` from each hashtag token."""
    return hashtag_tokens(spark, data_dir).withColumn(
        "written", text.strip_hash_prefix("token")
    )


WRITTEN_TAGS_SQL = f"SELECT *, token[2:] AS written FROM ({HASHTAG_TOKENS_SQL})"


def stripped_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the ``#`` prefix and trailing punctuation from each hashtag token; the result may be empty."""
    return written_tags(spark, data_dir).withColumn(
        "tag", text.strip_punctuation("written")
    )


STRIPPED_TAGS_SQL = f"SELECT *, regexp_replace(written, '{TRAILING_PUNCTUATION}', '') AS tag FROM ({WRITTEN_TAGS_SQL})"


def occurrences_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each tag."""
    return hashtags.count_tags(load_posts(spark, data_dir))


OCCURRENCES_PER_TAG_SQL = f"{POSTS_CTES} SELECT tag, tag_count FROM counts"


def popular_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags that meet the popularity threshold."""
    return hashtags.filter_popular_tags(occurrences_per_tag(spark, data_dir))


POPULAR_TAGS_SQL = f"{POSTS_CTES} SELECT * FROM popular"


def count_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the popular tag counts to CSV and return the raw output lines."""
    return spark.read.text(_write_counts(spark, data_dir)).toDF("line")


COUNT_FILE_LINES_SQL = f"{POSTS_CTES} SELECT concat_ws(',', {_csv_field('tag')}, tag_count) AS line FROM popular"


def stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the popular tag counts to CSV and read them back."""
    return csv_reports.read_tag_counts(spark, _write_counts(spark, data_dir))


STORED_COUNTS_SQL = POPULAR_TAGS_SQL


def bare_popular_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw hashtag occurrences that exactly match a popular tag; only these count toward co-occurrence."""
    posts = load_posts(spark, data_dir)
    occurrences = posts.select(
        F.explode(text.raw_hashtags("text")).alias("tag"), "post_id"
    )
    return hashtags.popular_tags(posts).keep(occurrences)


BARE_POPULAR_USES_SQL = (
    f"{POSTS_CTES} SELECT tag, post_id FROM tag_use JOIN popular USING (tag) WHERE bare"
)


def popular_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each post's popular tags into an array, excluding occurrences with trailing punctuation."""
    return baskets.build_popular_baskets(load_posts(spark, data_dir), "post_id")


POPULAR_BASKETS_SQL = f"""{POSTS_CTES}
SELECT post_id, list(tag ORDER BY position) AS tags
FROM tag_use JOIN popular USING (tag) WHERE bare GROUP BY row_no, post_id"""


def related_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct unordered pairs of popular tags that co-occur in a post, including self-pairs."""
    report_baskets = materialize(
        related.build_report_baskets(load_posts(spark, data_dir))
    )
    return related.build_related_pairs(
        report_baskets, baskets.build_popular_tag_lookup(report_baskets)
    )


RELATED_PAIRS_SQL = f"{POSTS_CTES} SELECT * FROM (SELECT tag, unnest(related) AS other FROM report) WHERE tag <= other"


def related_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each tag's related tags into an array."""
    return related.collect_related_lists(related_pairs(spark, data_dir))


RELATED_LISTS_SQL = f"{POSTS_CTES} SELECT tag, related FROM report"


def uncut_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's count and related tags, without the top-N limit."""
    return related.build_related_tag_report(load_posts(spark, data_dir))


UNCUT_REPORT_SQL = f"{POSTS_CTES} SELECT tag, tag_count, related FROM report"


def related_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each tag's related tags to the space-delimited string used in the stored report."""
    return uncut_report(spark, data_dir).select(
        "tag", text.join_tags("related").alias("related")
    )


RELATED_AS_TEXT_SQL = (
    f"{POSTS_CTES} SELECT tag, array_to_string(related, ' ') AS related FROM report"
)


def report_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's degree (its number of related tags)."""
    return uncut_report(spark, data_dir).select(
        "tag", F.array_size("related").alias("degree")
    )


REPORT_DEGREES_SQL = f"{POSTS_CTES} SELECT tag, len(related)::INT AS degree FROM report"


def report_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report to CSV and return the raw output lines."""
    path = posixpath.join(create_scratch_folder(spark), "report")
    csv_reports.write_tag_report(uncut_report(spark, data_dir), path)
    return spark.read.text(path).toDF("line")


REPORT_FILE_LINES_SQL = f"""{POSTS_CTES}
SELECT concat_ws(',', {_csv_field("tag")}, tag_count, {_csv_field("array_to_string(related, ' ')")}) AS line
FROM report"""


def stored_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report and read it back."""
    return export_tag_report(load_posts(spark, data_dir), create_scratch_folder(spark))


STORED_REPORT_SQL = UNCUT_REPORT_SQL


def report_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the report's top 500 tags by occurrence count."""
    top_tags_df = hashtags.top_tags(
        related.build_top_tags_report(load_posts(spark, data_dir))
    )
    return top_tags_df.withColumn("related", text.join_tags("related"))


REPORT_HEAD_SQL = POSTS_CTES + REPORT_TOP_TAGS_SELECT
