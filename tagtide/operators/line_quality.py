"""Data quality checks on raw JSON lines: field profiling, validation and per-shard metrics."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.fields import parse_count, parse_instant
from tagtide.sources.json_lines import (
    STRING_MARKER,
    is_blank,
    parse_line,
    parse_objects,
    add_string_markers,
)

_TYPE_BY_FIRST_CHARACTER = {
    STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

_POST_QUALITY_CHECKS: dict[str, Callable[[Column], Column]] = {
    "no_text": lambda post: post["text"].isNull(),
    "no_name": lambda post: post["screen_name"].isNull(),
    "no_time": lambda post: post["created_at"].isNull(),
    "bad_time": lambda post: _is_unparseable(post["created_at"], parse_instant),
    "bad_followers": lambda post: _is_unparseable(post["followers_count"], parse_count),
}
_COUNT_COLUMNS = ("blank_lines", "malformed_lines", "post_count", *_POST_QUALITY_CHECKS)
_REJECT_REASONS = {
    "malformed_lines": "malformed",
    "bad_time": "bad_time",
    "bad_followers": "bad_followers",
}


def _is_unparseable(raw_value: Column, parser: Callable[[Column], Column]) -> Column:
    return raw_value.isNotNull() & parser(raw_value).isNull()


def _infer_json_type(marked_value: Column) -> Column:
    json_type = F.when(marked_value.isNull(), "null")
    for first_character, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(marked_value.startswith(first_character), type_name)
    return json_type.otherwise("number")


def build_field_inventory(lines: DataFrame) -> DataFrame:
    """Count the posts and shards containing each combination of top-level key and JSON type.

    Parsing values as strings makes ``5`` and ``"5"`` indistinguishable, so every JSON string is first
    prefixed with a marker. A duplicate key within an object is counted once, using its last value.
    """
    marked_lines = lines.withColumn("line", add_string_markers("line"))
    objects = marked_lines.select(
        "shard", F.explode(parse_objects(F.col("line"))).alias("object")
    )
    reversed_entries = objects.select(
        "shard",
        F.reverse(F.map_keys("object")).alias("keys"),
        F.reverse(F.map_values("object")).alias("values"),
    )
    index = F.col("place")
    entries = reversed_entries.select(
        "*", F.posexplode("keys").alias("place", "key")
    ).filter(F.array_position("keys", F.col("key")) == index + 1)
    shard_counts = entries.groupBy(
        "key", _infer_json_type(F.get("values", index)).alias("json_type"), "shard"
    ).count()
    field = F.substr("key", F.lit(len(STRING_MARKER) + 1)).alias("field")
    return shard_counts.groupBy(field, "json_type").agg(
        F.sum("count").alias("post_count"),
        F.count("*").cast("int").alias("shard_count"),
        F.min("shard").alias("first_shard"),
    )


def audit_lines(lines: DataFrame) -> DataFrame:
    """Count quality check failures per line. Only rejected lines keep their raw text and get a ``reason``."""
    is_blank_line = is_blank("line")
    parsed = lines.withColumn("posts", parse_line("line"))

    def size_or_zero(posts: Column) -> Column:
        return F.coalesce(F.array_size(posts), F.lit(0))

    line_metrics = parsed.select(
        "shard",
        "line_id",
        "line",
        is_blank_line.cast("int").alias("blank_lines"),
        (~is_blank_line & F.col("posts").isNull()).cast("int").alias("malformed_lines"),
        size_or_zero(F.col("posts")).alias("post_count"),
        *(
            size_or_zero(F.filter("posts", is_invalid)).alias(name)
            for name, is_invalid in _POST_QUALITY_CHECKS.items()
        ),
    )
    reasons = F.concat_ws(
        ",",
        *(
            F.when(F.col(metric) > 0, reason)
            for metric, reason in _REJECT_REASONS.items()
        ),
    )
    is_rejected = reasons != ""
    return line_metrics.withColumns(
        {
            "reason": F.when(is_rejected, reasons),
            "line": F.when(is_rejected, F.col("line")),
        }
    )


def get_rejected_lines(audit: DataFrame) -> DataFrame:
    """Return the audited lines that are malformed or contain an unparseable timestamp or follower count."""
    return audit.filter(F.col("reason").isNotNull()).select(
        "shard", "line_id", "reason", "line"
    )


def summarize_shards(audit: DataFrame) -> DataFrame:
    """Sum the line-level audit metrics for each shard."""
    return audit.groupBy("shard").agg(
        F.count("*").alias("line_count"),
        *(F.sum(metric).alias(metric) for metric in _COUNT_COLUMNS),
    )
