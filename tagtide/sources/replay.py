"""Recreate the source file layout of archived tables, so file-based jobs can be rerun on them."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide import defaults
from tagtide.sources.filesystem import Location
from tagtide.sources.json_lines import shard_name
from tagtide.sources.scratch import create_scratch_folder


def _list_numbered_folders(parent: Location) -> list[tuple[int, Location]]:
    names_by_number = {int(name.partition("=")[2]): name for name in parent.names()}
    return [
        (number, parent / names_by_number[number]) for number in sorted(names_by_number)
    ]


def _move_parts_in_batches(
    parts: list[tuple[str, Location]], target_dir: Location, waves: int
) -> Iterator[str]:
    for batch_index in range(waves):
        for name, part in parts[
            batch_index * len(parts) // waves : (batch_index + 1) * len(parts) // waves
        ]:
            part.move_to(target_dir / name)
        yield str(target_dir)


def replay_shards(lines: DataFrame, waves: int) -> Iterator[str]:
    """Replay a line table's shards into a new directory in ``waves`` batches, yielding its path after each.

    Each shard becomes a file such as ``part-00007.json``, sorted by ``line_id``. A shard that is too large
    for a single task instead becomes a directory of that name containing multiple files.
    """
    spark = lines.sparkSession
    staging_dir = Location(spark, create_scratch_folder(spark))
    sorted_lines = lines.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "line_id"
    )
    sorted_lines.select("shard", "line").write.mode("append").partitionBy("shard").text(
        str(staging_dir)
    )
    shards = [
        (shard_name(shard), shard_dir.file_or_folder())
        for shard, shard_dir in _list_numbered_folders(staging_dir)
    ]
    return _move_parts_in_batches(
        shards, Location(spark, create_scratch_folder(spark)), waves
    )


def unpack_shards(lines: DataFrame, count: int = defaults.SHARD_COUNT) -> str:
    """Write all shards of a line table to a new directory. The first ``count`` shards get a file even if empty."""
    (path,) = replay_shards(lines, waves=1)
    output_dir = Location(lines.sparkSession, path)
    expected_names = {shard_name(shard) for shard in range(count)}
    for name in expected_names.difference(output_dir.names()):
        (output_dir / name).write_text("")
    return path


def replay_deliveries(feed: DataFrame, waves: int) -> Iterator[str]:
    """Replay a feed's deliveries into a new directory in ``waves`` batches, yielding its path after each.

    Deliveries arrive in ascending order. Each is a directory of Parquet files that appears atomically.
    """
    spark = feed.sparkSession
    staging_dir = Location(spark, create_scratch_folder(spark))
    rebalanced_feed = feed.withColumn("folder", F.col("delivery")).hint(
        "rebalance", "folder"
    )
    rebalanced_feed.write.mode("append").partitionBy("folder").parquet(str(staging_dir))
    deliveries = [
        (f"delivery-{number:05d}", delivery_dir)
        for number, delivery_dir in _list_numbered_folders(staging_dir)
    ]
    return _move_parts_in_batches(
        deliveries, Location(spark, create_scratch_folder(spark)), waves
    )
