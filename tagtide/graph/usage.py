"""The bipartite graph that connects each account to the tags it uses.

Accounts far outnumber tags, and edges outnumber both, so the edges are hash-partitioned into blocks by account
once and never reshuffled. Scores propagate from tags to accounts and back within a block, and only one row per
block and tag is shuffled.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.lookup import cached

_LINKS_PER_BLOCK = 2_000_000
_MIN_LINKS_PER_BLOCK = 25_000


@dataclass(frozen=True)
class UsageBlocks:
    """Account-tag edges partitioned into ``count`` blocks, with a routing table from tags to blocks.

    ``links`` has the columns ``block``, ``screen_name``, ``degree`` (of the account) and ``tag``.
    ``routes`` has one row per ``tag`` and ``block`` containing it, with the edge count in ``links``.
    """

    links: DataFrame
    routes: DataFrame
    count: int

    def tags(self) -> DataFrame:
        """Return each ``tag`` with its ``degree``."""
        return self.routes.groupBy("tag").agg(F.sum("links").alias("degree"))

    def to_accounts(self, messages: DataFrame) -> DataFrame:
        """For each ``screen_name``, sum the numeric columns of ``messages`` over the account's tags."""
        return (
            self._delivered(messages)
            .groupBy("block", "screen_name")
            .agg(*_sum_aggregates(messages))
            .drop("block")
        )

    def round_trip(self, messages: DataFrame, share: Column) -> DataFrame:
        """Sum ``messages`` per account, scale by ``share``, then propagate the results back and sum per ``tag``."""
        account_window = Window.partitionBy("block", "screen_name")
        contributions = [
            (F.sum(name).over(account_window) * share).alias(name)
            for name in messages.drop("tag").columns
        ]
        return (
            self._delivered(messages)
            .select("tag", *contributions)
            .groupBy("tag")
            .agg(*_sum_aggregates(messages))
        )

    def _delivered(self, messages: DataFrame) -> DataFrame:
        routed = (
            self.routes.drop("links")
            .join(messages.hint("shuffle_hash"), "tag")
            .repartitionById(self.count, "block")
        )
        # A hash join preserves the order of the edges, which avoids re-sorting by account.
        return self.links.join(routed.hint("shuffle_hash"), ["block", "tag"])


def _sum_aggregates(messages: DataFrame) -> list[Column]:
    return [F.sum(name).alias(name) for name in messages.drop("tag").columns]


@contextmanager
def in_blocks(uses: DataFrame, size: int) -> Iterator[UsageBlocks]:
    """Partition and cache ``size`` materialized, distinct (``screen_name``, ``tag``) pairs for iterative use."""
    parallelism = uses.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        size // _LINKS_PER_BLOCK, min(parallelism, size // _MIN_LINKS_PER_BLOCK), 2
    )
    partitioned = uses.withColumn(
        "block", F.pmod(F.hash("screen_name"), F.lit(num_blocks))
    ).repartitionById(num_blocks, "block")
    with (
        cached(
            partitioned.withColumn(
                "degree", F.count("*").over(Window.partitionBy("block", "screen_name"))
            )
        ) as links,
        cached(
            links.groupBy("block", "tag")
            .agg(F.count("*").alias("links"))
            .repartition("tag")
        ) as routes,
    ):
        yield UsageBlocks(links, routes, num_blocks)
