"""Ranking helpers. Top-N limits are applied per task first, so no single task sorts an entire group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.sources.scratch import materialize

# monotonically_increasing_id() stores the row number in the lower 33 bits and the partition ID in the upper bits.
_ROW_ID_BITS = 33


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, with a 1-based ``rank`` as the first column."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def rank_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with the keys first, then ``rank``, then the remaining columns.

    Spark also applies the limit before the shuffle if it is within
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    rank = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).alias("rank")
    )
    non_key_cols = [column for column in df.columns if column not in keys]
    return df.select(*keys, rank, *non_key_cols).filter(F.col("rank") <= limit)


def most_frequent(value: Column | str, count_col: str) -> Column:
    """Return an aggregate expression for the value with the highest ``count_col``; ties go to the lowest value."""
    return F.min_by(value, F.struct(-F.col(count_col), value))


def build_pairwise_comparisons(top_rows: DataFrame, limit: int, key: str) -> DataFrame:
    """Pair each row of a top-N list with every later row in ``key`` order, as the structs ``a`` and ``b``.

    The output size is bounded by ``limit``, the length of the list, regardless of data volume.
    """
    ranked = rank_top_n(top_rows.drop("rank"), [key], limit)
    row_struct = F.struct(*ranked.columns[1:])
    left = ranked.select(row_struct.alias("a"), F.col("rank").alias("place"))
    preceding_ranks = F.explode(F.sequence(F.lit(0), F.col("rank") - 1)).alias("place")
    right = ranked.select(row_struct.alias("b"), preceding_ranks)
    return right.join(left, "place").select("a", "b")


def with_ordered_ids(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Materialize ``df`` with a unique ``id`` that increases with a total ordering, using a distributed sort."""
    return materialize(
        df.orderBy(*order_by).withColumn("id", F.monotonically_increasing_id())
    )


def with_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a consecutive 1-based ``rank`` over a total ordering. Scales to any number of rows."""
    indexed = with_ordered_ids(df, order_by).withColumn(
        "part", F.shiftright("id", _ROW_ID_BITS)
    )
    partition_offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = (
        indexed.groupBy("part").count().select("part", partition_offset.alias("offset"))
    )
    rank = F.col("offset") + F.col("id") % 2**_ROW_ID_BITS + 1
    # Safe to broadcast: there is one offset per partition, regardless of row count.
    return indexed.join(F.broadcast(offsets), "part").select(
        rank.alias("rank"), *df.columns
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``weight`` over all preceding rows as ``output_col``, using a distributed sort.

    Tied rows are accumulated sequentially and may be split across tasks, so any number of ties is supported.
    """
    indexed = with_ordered_ids(
        df.withColumn("_origin", F.spark_partition_id()), [*order_by, "_origin"]
    )
    indexed = indexed.withColumn("_part", F.shiftright("id", _ROW_ID_BITS))
    totals = indexed.groupBy("_part").agg(F.sum(weight).alias("total"))
    offsets = totals.select(
        "_part",
        (F.sum("total").over(Window.orderBy("_part")) - F.col("total")).alias(
            "_offset"
        ),
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("_offset") + F.sum(weight).over(running_window) - weight
    # Safe to broadcast: there is one offset per partition, regardless of row count.
    return indexed.join(F.broadcast(offsets), "_part").select(
        *df.columns, prefix_sum.alias(output_col)
    )
