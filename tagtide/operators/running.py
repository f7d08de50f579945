"""Skew-resistant running aggregates and exact medians that split hot keys across tasks."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.lookup import find_hot_keys
from tagtide.sources.scratch import materialize_with_count

# An aggregate function that can merge its own partial results (e.g. F.sum, F.min, F.max) and its input column.
RunningAggregate = tuple[Callable[[str], Column], Column]

# Block sizes as powers of two: about 72 minutes for microsecond timestamps, and 65,536 values for integers.
TIME_BLOCK_BITS = 32
VALUE_BLOCK_BITS = 16

_MIN_POSITION = -(2**63)
_POSITION_COLUMN = "_position"
_BLOCK_COLUMN = "_block"


def with_running_aggregates(
    df: DataFrame,
    key: str,
    position: Column,
    aggregates: Mapping[str, RunningAggregate],
    *,
    strictly_before: bool = False,
    block_bits: int = TIME_BLOCK_BITS,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per key, ordered by ``position``, which must be a non-null integer.

    Hot keys are split into blocks by position range and sorted in separate tasks. Each block receives
    one carry-over row that aggregates all preceding blocks. Every other key forms a single block.

    Detecting hot keys and aggregating their blocks takes two extra passes, so ``df`` is materialized first
    unless ``outline`` is given. ``outline`` is a cheaper DataFrame for those passes to read. It must have a row
    for every key and position in ``df`` and produce the same aggregate results.
    """
    input_cols = {_POSITION_COLUMN: position} | {
        name: value for name, (_, value) in aggregates.items()
    }
    if outline is None:
        prepared_df, row_count = materialize_with_count(df.withColumns(input_cols))
        outline = prepared_df
    else:
        prepared_df = df.withColumns(input_cols)
        row_count = None
        outline = outline.withColumns(input_cols)
    is_hot_key = F.col(key).isin(
        *find_hot_keys(outline.groupBy(key).count(), key, "count", row_count)
    )
    block_id = F.when(is_hot_key, F.shiftright(_POSITION_COLUMN, block_bits))
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}

    preceding_blocks = (
        Window.partitionBy(key)
        .orderBy(_BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over_df = (
        outline.filter(is_hot_key)
        .groupBy(key, block_id.alias(_BLOCK_COLUMN))
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(preceding_blocks) for name, expr in agg_exprs.items()}
        )
    )
    # A carry-over row has a null position, so it sorts first in its block.
    running_window = (
        Window.partitionBy(key, _BLOCK_COLUMN)
        .orderBy(_POSITION_COLUMN)
        .rangeBetween(
            Window.unboundedPreceding, -1 if strictly_before else Window.currentRow
        )
    )
    return (
        prepared_df.withColumn(_BLOCK_COLUMN, block_id)
        .unionByName(carry_over_df, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .filter(F.col(_POSITION_COLUMN).isNotNull())
        .drop(_POSITION_COLUMN, _BLOCK_COLUMN)
    )


def summarize_distribution(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the ``count``, ``mean``, exact ``median`` and ``positive_share`` of an integer column per key.

    Nulls are ignored. Spark's built-in exact median collects a group's values in one task. This instead uses
    a running sum that starts at minus the group size and adds two per value, so it crosses zero at the median.
    """
    value = F.col(value_col)
    frequency = F.col("copies")
    balance = F.col("balance")
    histogram = (
        df.filter(value.isNotNull())
        .groupBy(key, value_col)
        .agg(F.count("*").alias("copies"))
    )
    initial_balances = histogram.groupBy(key).agg((-F.sum(frequency)).alias("balance"))
    deltas = histogram.withColumn("balance", 2 * frequency).unionByName(
        initial_balances, allowMissingColumns=True
    )
    position = F.coalesce(value.cast("long"), F.lit(_MIN_POSITION))
    balances = with_running_aggregates(
        deltas,
        key,
        position,
        {"balance": (F.sum, balance)},
        block_bits=VALUE_BLOCK_BITS,
    )
    lower_median = F.min(F.when(balance >= 0, value)).cast("double")
    upper_median = F.min(F.when(balance > 0, value)).cast("double")
    return balances.groupBy(key).agg(
        F.sum(frequency).alias("count"),
        (F.sum(value.cast("double") * frequency) / F.sum(frequency)).alias("mean"),
        ((lower_median + upper_median) / 2).alias("median"),
        (F.sum(F.when(value > 0, frequency).otherwise(0)) / F.sum(frequency)).alias(
            "positive_share"
        ),
    )
