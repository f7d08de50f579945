"""Skew-resistant joins between a large DataFrame and a smaller lookup table."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tagtide.sources.scratch import materialize_with

BROADCAST_BYTES_SETTING = "spark.tagtide.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Maximum number of keys to inline in a query plan as an IN filter.
MAX_INLINE_KEYS = 2000

_HEAP_PER_BROADCAST_BYTE = 48
_ROW_OVERHEAD_BYTES = 32
_VALUE_BYTES = 16
_SALT_COLUMN = "_salt"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial partition count if set."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. The default is reduced when the driver heap is small."""
    configured_limit = spark.conf.get(BROADCAST_BYTES_SETTING, None)
    if configured_limit is not None:
        return int(configured_limit)
    return min(
        DEFAULT_BROADCAST_BYTES,
        spark._jvm.Runtime.getRuntime().maxMemory() // _HEAP_PER_BROADCAST_BYTE,
    )


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a value's in-memory size. Nested values are sized by their string representation."""
    if not isinstance(
        field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
    ):
        return F.lit(_VALUE_BYTES)
    size_bytes = F.octet_length(F.col(field.name).cast("string")).cast("long")
    if isinstance(field.dataType, ArrayType):
        size_bytes += F.array_size(field.name).cast("long") * _VALUE_BYTES
    return _VALUE_BYTES + F.coalesce(size_bytes, F.lit(0))


def _table_stats_aggregates(table: DataFrame, weight_col: str | None) -> list[Column]:
    """Return aggregate expressions for a table's estimated size in bytes, total weight and maximum weight."""
    row_bytes = sum(
        (_estimate_field_bytes(field) for field in table.schema),
        F.lit(_ROW_OVERHEAD_BYTES),
    )
    weight = F.col(weight_col) if weight_col else F.lit(0)
    return [
        F.coalesce(stat, F.lit(0))
        for stat in (F.sum(row_bytes), F.sum(weight), F.max(weight))
    ]


def _hot_key_threshold(
    spark: SparkSession, total_weight: Column | int
) -> Column | float:
    return total_weight / (2 * get_shuffle_partitions(spark))


def find_hot_keys(
    weights: DataFrame, key: str, weight_col: str, total: int | None = None
) -> tuple:
    """Return the keys that would each fill more than half a shuffle partition, given one weight per key.

    The result is bounded by twice the number of shuffle partitions, regardless of table size.
    """
    threshold = _hot_key_threshold(
        weights.sparkSession,
        weights.agg(F.sum(weight_col)).scalar() if total is None else total,
    )
    return tuple(
        row[key]
        for row in weights.filter(
            (F.col(weight_col) > threshold) & (F.col(weight_col) > 1)
        )
        .select(key)
        .collect()
    )


@contextmanager
def cached(partitioned: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context, preserving partitioning. Lost partitions are recomputed from lineage."""
    partitioned.persist()
    try:
        # Populate the cache eagerly: the planner only knows its partitioning once it is materialized.
        partitioned.write.format("noop").mode("append").save()
        yield partitioned
    finally:
        partitioned.unpersist()


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its join key and join strategy.

    The table is broadcast if its estimated size is within ``spark.tagtide.broadcastBytes``. Otherwise a
    shuffle join is used, with hot keys salted and their lookup rows replicated for every salt value.
    """

    table: DataFrame
    key: str
    fits_broadcast: bool
    hot_keys: tuple = ()

    @classmethod
    def measure(
        cls, table: DataFrame, key: str, weight_col: str | None = None
    ) -> "Lookup":
        """Create a lookup from a materialized table, computing statistics to choose the join strategy.

        ``weight_col`` holds the number of rows expected to join to each key. Without it, skew in
        a shuffle join is left to adaptive query execution.
        """
        return cls._sized(
            table,
            key,
            weight_col,
            *table.agg(*_table_stats_aggregates(table, weight_col)).first()
        )

    @classmethod
    def store(cls, df: DataFrame, key: str, weight_col: str | None = None) -> "Lookup":
        """Materialize ``df`` as a lookup, collecting the same statistics as ``measure`` during the write."""
        table, *stats = materialize_with(df, *_table_stats_aggregates(df, weight_col))
        return cls._sized(table, key, weight_col, *stats)

    @classmethod
    def _sized(
        cls,
        table: DataFrame,
        key: str,
        weight_col: str | None,
        size_bytes: int,
        total_weight: int,
        max_weight: int,
    ) -> "Lookup":
        spark = table.sparkSession
        if size_bytes <= get_broadcast_limit(spark):
            return cls(table, key, fits_broadcast=True)
        is_skewed = max_weight > _hot_key_threshold(spark, total_weight)
        return cls(
            table,
            key,
            False,
            find_hot_keys(table, key, weight_col, total_weight) if is_skewed else (),
        )

    def keyed_by(self, key: str, weight_col: str) -> "Lookup":
        """Return a copy that uses another unique column as the join key."""
        return replace(self.weighted_by(self.table, key, weight_col), key=key)

    def weighted_by(self, weights: DataFrame, key: str, weight_col: str) -> "Lookup":
        """Return a copy with hot keys detected from ``weights``, which has one weight per key."""
        return replace(
            self,
            hot_keys=(
                () if self.fits_broadcast else find_hot_keys(weights, key, weight_col)
            ),
        )

    def salted_for(self, df: DataFrame, on: str | None = None) -> "Lookup":
        """Return a copy with hot keys detected from a materialized ``df``, for when the lookup lacks weights."""
        on = on or self.key
        return (
            self
            if self.fits_broadcast
            else self.weighted_by(df.groupBy(on).count(), on, "count")
        )

    def with_table(self, table: DataFrame) -> "Lookup":
        """Reuse the join strategy for another table, which must have no more keys and no wider rows."""
        return replace(self, table=table)

    @cached_property
    def few_keys(self) -> list | None:
        """All keys of a materialized table, or None if it is not broadcast or has more than ``MAX_INLINE_KEYS``."""
        if not self.fits_broadcast:
            return None
        key_rows = self.table.select(self.key).coalesce(1).take(MAX_INLINE_KEYS + 1)
        return (
            [key for (key,) in key_rows] if len(key_rows) <= MAX_INLINE_KEYS else None
        )

    def fetch(self, stored_df: DataFrame) -> DataFrame:
        """Filter a large stored table like ``keep``, pushing the keys or their range down for data skipping."""
        key = F.col(self.key)
        if self.few_keys is not None:
            return stored_df.filter(key.isin(self.few_keys))
        in_range_df = stored_df.filter(
            key.between(*self.table.agg(F.min(key), F.max(key)).first())
        )
        return self.salted_for(in_range_df).keep(in_range_df)

    def keep(self, df: DataFrame, on: str | None = None) -> DataFrame:
        """Return the rows whose key is in the lookup table (left semi join).

        If the rows are also being aggregated, call this after the aggregation. A shuffle join then moves
        fewer rows, and Spark automatically pushes a broadcast join below the aggregation.
        """
        return self.attach(df, on=on, how="left_semi")

    def discard(self, df: DataFrame, on: str | None = None) -> DataFrame:
        """Return the rows whose key is not in the lookup table (left anti join)."""
        return self.attach(df, on=on, how="left_anti")

    def attach(
        self,
        df: DataFrame,
        *columns: Column | str,
        on: str | None = None,
        how: str = "inner"
    ) -> DataFrame:
        """Join ``columns`` from the lookup table onto ``df``, whose join key is the column ``on``."""
        on = on or self.key
        lookup_df = self.table.select(F.col(self.key).alias(on), *columns)
        if self.fits_broadcast:
            return df.join(F.broadcast(lookup_df), on, how)
        if not self.hot_keys:
            return df.join(lookup_df, on, how)
        replicated_df = lookup_df.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._salts(on) - 1))
        )
        return (
            self._salted(df, on)
            .join(replicated_df, [on, _SALT_COLUMN], how)
            .drop(_SALT_COLUMN)
        )

    @contextmanager
    def arranged(self, df: DataFrame, on: str) -> Iterator[DataFrame]:
        """Repartition, sort and cache a materialized ``df`` so that repeated joins on ``on`` shuffle it only once."""
        if self.fits_broadcast:
            yield df
            return
        join_keys = [on, _SALT_COLUMN] if self.hot_keys else [on]
        salted_df = self._salted(df, on) if self.hot_keys else df
        repartitioned_df = salted_df.repartition(
            get_shuffle_partitions(df.sparkSession), *join_keys
        )
        with cached(repartitioned_df.sortWithinPartitions(*join_keys)) as cached_df:
            yield cached_df

    def _salts(self, on: str) -> Column:
        return F.when(
            F.col(on).isin(*self.hot_keys),
            get_shuffle_partitions(self.table.sparkSession),
        ).otherwise(1)

    def _salted(self, df: DataFrame, on: str) -> DataFrame:
        # Salt by input partition ID so that exact duplicate rows are also distributed.
        return (
            df
            if _SALT_COLUMN in df.columns
            else df.withColumn(_SALT_COLUMN, F.spark_partition_id() % self._salts(on))
        )
