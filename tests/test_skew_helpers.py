"""Tests that the skew-handling helpers distribute hot keys across tasks and match the equivalent plain operations."""

import random
from collections import defaultdict
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tagtide.operators import related
from tagtide.operators.baskets import thinned
from tagtide.operators.lookup import BROADCAST_BYTES_SETTING, Lookup, find_hot_keys
from tagtide.operators.ranking import (
    build_pairwise_comparisons,
    rank_top_n_per_group,
    with_global_rank,
    with_exclusive_prefix_sum,
)
from tagtide.operators.running import summarize_distribution, with_running_aggregates
from tagtide.sources.scratch import materialize
from tests.builders import settings, make_posts_df_from_texts
from tests.comparison import (
    assert_rows_equal,
    get_physical_plan,
    recorded_plans,
    collect_rows,
)

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_df(spark):
    """Return a DataFrame of 12,000 rows, half of which have the hot key 0."""
    return spark.range(0, 12_000, numPartitions=16).withColumn(
        "key", (F.col("id") % 2) * (F.col("id") % 400)
    )


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark):
    with settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert Lookup.measure(spark.range(10), "id").fits_broadcast
        text_col = F.repeat(F.lit("x"), 1000)
        for large_col in (
            text_col,
            F.struct(text_col),
            text_col.cast("binary"),
            F.array_repeat("id", 200),
        ):
            assert not Lookup.measure(
                spark.range(1).withColumn("large", large_col), "id"
            ).fits_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    skewed_df = make_skewed_df(spark).unionByName(
        spark.range(1), allowMissingColumns=True
    )
    lookup_df = skewed_df.groupBy("key").count().filter(F.col("key") < 200)
    lookup = Lookup.measure(lookup_df, "key", "count")
    assert lookup.hot_keys == (0,)
    assert_rows_equal(
        lookup.attach(skewed_df, "count", how=how),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_salted_join_distributes_duplicate_rows_evenly(spark, no_broadcast):
    skewed_df = make_skewed_df(spark).select("key")
    with settings(spark, NO_COALESCING_CONF):
        joined_df = Lookup.measure(
            skewed_df.groupBy("key").count(), "key", "count"
        ).keep(skewed_df)
        partition_sizes_df = (
            joined_df.groupBy(F.spark_partition_id()).count().select("count")
        )
        assert max(collect_rows(partition_sizes_df)) < (12_000 * 0.4,)


def test_hot_keys_missing_from_lookup_are_detected_from_probe_side(spark, no_broadcast):
    skewed_df = make_skewed_df(spark)
    lookup = Lookup.measure(spark.range(1, 400).toDF("key"), "key").salted_for(
        skewed_df
    )
    assert lookup.hot_keys == (0,)
    assert lookup.discard(skewed_df).count() == 6000


def test_prepartitioned_rows_are_not_reshuffled(spark, no_broadcast):
    skewed_df = materialize(make_skewed_df(spark))
    lookup = Lookup.measure(
        materialize(skewed_df.groupBy("key").count()), "key", "count"
    )
    with lookup.arranged(skewed_df, "key") as prepartitioned_df:
        joined_df = lookup.attach(prepartitioned_df, "count")
        plan_above_cache_scan = get_physical_plan(joined_df).partition(
            "InMemoryTableScan"
        )[0]
        assert (
            "SortMergeJoin" in plan_above_cache_scan
            and "Exchange" not in plan_above_cache_scan
        )
        assert joined_df.count() == skewed_df.count()
    assert not prepartitioned_df.is_cached


@pytest.mark.parametrize("strictly_before", [False, True])
def test_running_aggregates_match_plain_window(spark, strictly_before):
    skewed_df = make_skewed_df(spark).withColumn(
        "at", (F.col("id") * 7919) % 1001 - 500
    )
    sparse_col = F.when(F.col("id") % 97 == 0, F.col("id"))
    window_spec = (
        Window.partitionBy("key")
        .orderBy("at")
        .rangeBetween(Window.unboundedPreceding, -int(strictly_before))
    )
    expected_df = skewed_df.withColumns(
        {
            "total": F.sum("id").over(window_spec),
            "peak": F.max(sparse_col).over(window_spec),
        }
    )
    aggregates = {"total": (F.sum, F.col("id")), "peak": (F.max, sparse_col)}
    actual_df = with_running_aggregates(
        skewed_df,
        "key",
        F.col("at"),
        aggregates,
        strictly_before=strictly_before,
        block_bits=3,
    )
    assert_rows_equal(actual_df, collect_rows(expected_df))


def test_running_aggregates_with_outline_distribute_hot_key_without_materializing(
    spark,
):
    skewed_df = make_skewed_df(spark)
    sparse_col = F.when(F.col("id") % 97 == 0, F.col("id"))
    expected_df = skewed_df.withColumn(
        "peak", F.max(sparse_col).over(Window.partitionBy("key").orderBy("id"))
    )
    with settings(spark, NO_COALESCING_CONF), recorded_plans() as plans:
        outline_df = skewed_df.union(skewed_df)
        actual_df = with_running_aggregates(
            skewed_df,
            "key",
            F.col("id"),
            {"peak": (F.max, sparse_col)},
            block_bits=3,
            outline=outline_df,
        )
        assert_rows_equal(actual_df, collect_rows(expected_df))
        partition_sizes_df = (
            actual_df.groupBy(F.spark_partition_id())
            .agg(F.count("peak").alias("count"))
            .select("count")
        )
        assert max(collect_rows(partition_sizes_df)) < (12_000 * 0.4,)
    assert not plans


def test_medians_are_exact(spark):
    rng = random.Random(1)
    values = [
        None,
        -(2**40),
        -70_000,
        -1,
        0,
        0,
        3,
        65_535,
        65_536,
        2**40,
        *range(0, 900_000, 7001),
    ]
    rows = [
        (rng.choice([0, rng.randrange(150)]), rng.choice(values)) for _ in range(1000)
    ]
    values_by_key = defaultdict(list)
    for key, value in rows:
        if value is not None:
            values_by_key[key].append(value)
    expected = [
        (
            key,
            len(group),
            float(np.mean(group)),
            float(np.median(group)),
            float(np.mean(np.greater(group, 0))),
        )
        for key, group in values_by_key.items()
    ]
    assert_rows_equal(
        summarize_distribution(
            spark.createDataFrame(rows, "key int, value bigint"), "key", "value"
        ),
        expected,
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_n_df = rank_top_n_per_group(make_skewed_df(spark), ["key"], ["id"], 3)
    assert "3, Partial" in get_physical_plan(top_n_df)


def test_global_rank_is_contiguous_across_partitions(spark):
    with settings(spark, NO_COALESCING_CONF):
        ranked_df = with_global_rank(spark.range(500).toDF("value"), [F.desc("value")])
        assert_rows_equal(ranked_df, [(500 - value, value) for value in range(500)])


def test_pairwise_comparisons_contain_each_pair_once(spark):
    pairs_df = (
        build_pairwise_comparisons(spark.range(5), 5, "id")
        .select("a.id", "b.id")
        .toDF("a", "b")
    )
    assert_rows_equal(pairs_df, list(combinations(range(5), 2)))


def test_prefix_sum_accumulates_across_partitions_and_ties(spark):
    with settings(spark, NO_COALESCING_CONF):
        prefix_sums_df = with_exclusive_prefix_sum(
            make_skewed_df(spark).select("key"), ["key"], F.lit(2), "before"
        )
        assert_rows_equal(
            prefix_sums_df,
            list(
                zip(
                    sorted(key for _, key in collect_rows(make_skewed_df(spark))),
                    range(0, 24_000, 2),
                )
            ),
        )


def test_hot_key_limit_scales_with_shuffle_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        assert (
            len(
                find_hot_keys(
                    spark.range(1500).withColumn("rows", F.lit(100)), "id", "rows"
                )
            )
            == 1500
        )


def test_infrequent_tags_are_pruned_before_pair_generation(spark, no_broadcast):
    posts_df = make_posts_df_from_texts(spark, [f"#a #b #rare{i}" for i in range(50)])
    with mock.patch.object(
        related, "members_in_pieces", wraps=related.members_in_pieces
    ) as explode_spy:
        related.build_related_tag_report(posts_df, min_count=2)
    assert_rows_equal(explode_spy.call_args.args[0], [(["a", "b"], 50)])


def test_join_based_pruning_aggregates_duplicate_baskets_and_drops_empty_ones(
    spark, no_broadcast
):
    tag_lookup = Lookup.measure(
        spark.createDataFrame([("a",), ("b",)], "tag string"), "tag"
    )
    basket_counts = [
        (["a", "a", "b", "x"], 2),
        (["a", "b", "x"], 3),
        (["b", "y"], 7),
        (["x"], 1),
        ([], 1),
        (None, 1),
    ]
    rows = [(key, *basket) for key in (1, None, None) for basket in basket_counts]
    baskets_df = spark.createDataFrame(
        rows, "key int, tags array<string>, posts bigint"
    )
    assert_rows_equal(
        thinned(baskets_df.drop("key"), tag_lookup), [(["a", "b"], 15), (["b"], 21)]
    )
    expected_by_key = [
        (1, ["a", "b"], 5),
        (1, ["b"], 7),
        (None, ["a", "b"], 10),
        (None, ["b"], 14),
    ]
    assert_rows_equal(thinned(baskets_df, tag_lookup), expected_by_key)
