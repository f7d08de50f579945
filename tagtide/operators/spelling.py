"""Detection of misspelled hashtags: tags at edit distance 1 from a much more frequent tag.

Two tags are one edit apart if and only if they share a wildcard pattern, formed by replacing one character with
a wildcard or inserting one. Only the most frequent tag per pattern is needed, so no pairs are generated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.lookup import Lookup
from tagtide.sources.scratch import materialize

# Longer patterns are replaced by their SHA-256 hex digest, which has this length.
_MAX_PLAIN_PATTERN_LENGTH = 64


def _generate_wildcard_patterns(tag_counts: DataFrame) -> DataFrame:
    """Return one row per tag and ``pattern``. The wildcard is a space, since tags never contain one."""
    edit_index = F.col("step")
    prefix = F.left("tag", F.shiftright(edit_index, 1))
    suffix = F.substr("tag", F.shiftright(edit_index + 1, 1) + 1)
    pattern = F.concat(prefix, F.lit(" "), suffix)
    pattern_key = F.when(
        F.length(pattern) <= _MAX_PLAIN_PATTERN_LENGTH, pattern
    ).otherwise(F.sha2(pattern, 256))
    edits = tag_counts.select(
        "tag",
        "tag_count",
        F.explode(F.sequence(F.lit(0), 2 * F.length("tag"))).alias("step"),
    )
    return edits.select("tag", "tag_count", pattern_key.alias("pattern"))


def find_misspellings(
    tag_counts: DataFrame, min_length: int = 5, min_ratio: int = 10
) -> DataFrame:
    """Return each likely misspelled tag with its correction, ``likely_tag``, and that tag's ``likely_count``.

    The correction is the most frequent tag that differs by one inserted, deleted or substituted code point, has
    at least ``min_length`` code points and is used at least ``min_ratio`` times as often. Ties are broken by
    tag, ascending.
    """
    if min_ratio < 2:
        raise ValueError(
            "min_ratio must be at least 2, or every tag would be its own best spelling"
        )
    tag_counts = materialize(tag_counts.withColumn("length", F.length("tag")))
    reference_tags = tag_counts.filter(
        (F.col("length") >= min_length) & (F.col("tag_count") >= min_ratio)
    )

    # Prune before generating patterns: most long tags are rare and have no frequent enough tag of similar length.
    lengths = reference_tags.withColumn(
        "length", F.explode(F.sequence(F.col("length") - 1, F.col("length") + 1))
    )
    max_counts = Lookup.store(
        lengths.groupBy("length").agg(F.max("tag_count").alias("peak")), "length"
    )
    candidates = (
        max_counts.salted_for(tag_counts)
        .attach(tag_counts, "peak")
        .filter(F.col("tag_count") * min_ratio <= F.col("peak"))
    )

    sort_key = F.struct((-F.col("tag_count")).alias("behind"), "tag", "tag_count")
    best_by_pattern = Lookup.store(
        _generate_wildcard_patterns(reference_tags)
        .groupBy("pattern")
        .agg(F.min(sort_key).alias("best")),
        "pattern",
    )
    return (
        best_by_pattern.attach(_generate_wildcard_patterns(candidates), "best")
        .filter(F.col("best.tag_count") >= F.col("tag_count") * min_ratio)
        .groupBy("tag", "tag_count")
        .agg(
            F.min("best")["tag"].alias("likely_tag"),
            F.max("best.tag_count").alias("likely_count"),
        )
    )
