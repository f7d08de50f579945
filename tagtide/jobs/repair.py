"""Normalize shards from different exporters into a corpus with a uniform format.

The readers match keys case-sensitively and accept only ISO timestamps, so a post containing ``Verified`` or
``Mon Mar 04 10:00:00 +0000 2024`` would otherwise silently lose its flag or timestamp.
"""

import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.functions.fields import twitter_time_to_iso
from tagtide.sources import json_lines
from tagtide.sources.filesystem import SUCCESS_MARKER, Location
from tagtide.sources.outputs import Output
from tagtide.sources.tables import POST_FIELDS

CORPUS = "corpus"
MALFORMED_LINES = "malformed_lines"

_SHARD_NAME_PATTERN = re.compile(
    rf"{re.escape(defaults.SHARD_PREFIX)}(\d{{{json_lines.SHARD_DIGITS},}})"
)


def _list_shard_numbers(directory: Location) -> set[int]:
    matches = {name: _SHARD_NAME_PATTERN.match(name) for name in directory.names()}
    if invalid_names := [name for name, match in matches.items() if not match]:
        raise ValueError(f"{directory / invalid_names[0]} is not a numbered shard")
    return {int(match[1]) for match in matches.values()}


def _last_value(entries: Column, key: str) -> Column:
    matching_entries = F.filter(
        entries, lambda entry: entry["key"].rlike(rf"(?i)^{key}\z")
    )
    return F.try_element_at(matching_entries, F.lit(-1))["value"].alias(key)


def repair_lines(lines: DataFrame) -> DataFrame:
    """Normalize raw lines to one ``line`` per post, keeping the ``shard`` and leaving ``malformed`` lines unchanged.

    Key matching ignores ASCII case, and duplicate keys resolve to the last value. Nothing else is inferred.
    """
    parsed = lines.filter(~json_lines.is_blank("line")).withColumn(
        "objects", json_lines.parse_objects(F.col("line"))
    )
    is_malformed = F.isnull("objects").alias("malformed")
    posts = parsed.select(
        "shard", "line", is_malformed, F.explode_outer("objects").alias("object")
    )
    raw_df = posts.filter(F.col("malformed") | F.isnotnull("object")).select(
        "shard",
        "line",
        "malformed",
        *(_last_value(F.map_entries("object"), key) for key in POST_FIELDS),
    )
    raw_df = raw_df.withColumn("created_at", twitter_time_to_iso(F.col("created_at")))
    line = F.when(F.col("malformed"), F.col("line")).otherwise(
        json_lines.to_json_line(*json_lines.cast_post_fields())
    )
    return raw_df.select("malformed", "shard", line.alias("line"))


def _finalize_shards(
    staging: Location, target: Location, expected_shards: set[int]
) -> None:
    """Move staged partitions to their final shard names, writing empty files for missing ``expected_shards``."""
    target.make_folder()
    written_shards = {int(name.removeprefix("shard=")) for name in staging.names()}
    for shard_number in written_shards | expected_shards:
        shard_path = target / json_lines.shard_name(shard_number)
        if shard_number in written_shards:
            (staging / f"shard={shard_number}").file_or_folder().move_to(shard_path)
        else:
            shard_path.write_text("")
    (target / SUCCESS_MARKER).write_text("")


def repair_corpus(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Rewrite all input shards to ``corpus`` and quarantine bad lines in ``malformed_lines``, in a single pass.

    Posts keep their shard number. A shard becomes a directory if multiple tasks wrote to it. Returns
    the posts of the new corpus with their ``shard``.
    """
    shard_numbers = _list_shard_numbers(Location(spark, input_dir))
    lines = json_lines.read_shard_lines(
        spark, posixpath.join(input_dir, defaults.SHARD_PREFIX)
    )
    corpus = Output(spark, output_dir, CORPUS)
    quarantine = Output(spark, output_dir, MALFORMED_LINES)
    with corpus.replacing() as corpus_path, quarantine.replacing() as quarantine_path:
        staging = Location(spark, f"{corpus_path}-staging")
        repair_lines(lines).write.partitionBy("malformed", "shard").text(str(staging))
        _finalize_shards(
            staging / "malformed=false", Location(spark, corpus_path), shard_numbers
        )
        _finalize_shards(
            staging / "malformed=true", Location(spark, quarantine_path), set()
        )
    return json_lines.read_shards(
        spark, posixpath.join(corpus.path, defaults.SHARD_PREFIX), count=None
    )
