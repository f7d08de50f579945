"""Tests for operator behaviour not covered by the SQL comparisons, which use default settings."""

import random
from datetime import date
from itertools import combinations
from unittest import mock

import pytest

from tagtide.operators import (
    account_pairs,
    charts,
    followers,
    growth,
    itemsets,
    related,
    trends,
)
from tagtide.operators.baskets import LONG_BASKET_THRESHOLD
from tagtide.operators.line_quality import build_field_inventory
from tagtide.operators.lookup import Lookup
from tagtide.operators.watchlist import match_terms
from tagtide.sources.tables import LINE_SCHEMA, load_posts, load_terms
from tests.builders import at, post, make_posts_df, make_posts_df_from_texts
from tests.comparison import assert_rows_equal, recorded_plans, collect_rows

TEXTS = [
    "#a #b",
    "#a #a #c",
    "#b, #c",
    "#d. #A",
    "#d! #rare #a",
    "#solo",
    "#solo ### x#a",
    None,
]


def test_related_tags_ignore_punctuated_tokens_and_include_self(spark):
    report_df = related.build_related_tag_report(
        make_posts_df_from_texts(spark, TEXTS), min_count=2
    )
    expected = [
        (1, "a", 4, "a b c"),
        (2, "solo", 2, "solo"),
        (3, "c", 2, "a c"),
        (4, "b", 2, "a b"),
    ]
    assert_rows_equal(related.rank_report_tags(report_df), expected)
    assert_rows_equal(related.rank_report_tags(report_df, limit=1), expected[:1])


def test_related_tags_can_clean_tokens_and_exclude_self(spark):
    report_df = related.build_related_tag_report(
        make_posts_df_from_texts(spark, TEXTS),
        2,
        clean_related=True,
        include_self=False,
    )
    expected = {
        "a": ["b", "c", "d"],
        "b": ["a", "c"],
        "c": ["a", "b"],
        "d": ["a"],
        "solo": [],
    }
    assert dict(collect_rows(report_df.select("tag", "related"))) == expected


def test_charts_limit_by_popularity_before_ordering_by_degree(spark):
    report_df = related.build_related_tag_report(
        make_posts_df_from_texts(spark, TEXTS), min_count=2
    )
    assert_rows_equal(
        charts.build_tag_degrees(report_df, limit=3),
        [("a", 3, 1, 1), ("solo", 1, 2, 3), ("c", 2, 3, 2)],
    )
    assert_rows_equal(
        charts.build_tag_weights(report_df, limit=2, small_limit=1),
        [(1, "a", 4.0, True), (2, "solo", 2.0, False)],
    )


def test_related_tags_are_symmetric_and_independent_of_partitioning(spark, sample_dir):
    posts_df = load_posts(spark, sample_dir)
    report_rows = collect_rows(related.build_related_tag_report(posts_df, min_count=20))
    related_by_tag = {tag: related_tags for tag, _, related_tags in report_rows}
    assert all(
        tag in related_by_tag[other]
        for tag, related_tags in related_by_tag.items()
        for other in [tag, *related_tags]
    )
    assert_rows_equal(
        related.build_related_tag_report(posts_df.repartition(7), min_count=20),
        report_rows,
    )


def test_large_basket_generates_pairs_only_for_popular_tags(spark, no_broadcast):
    rare_tags_text = " ".join(f"#once{i}" for i in range(50_000))
    posts_df = make_posts_df(
        spark,
        [
            post("#a #b", time="2024-03-04"),
            post(f"#a {rare_tags_text}", time="2024-03-11"),
        ],
    )
    assert_rows_equal(
        related.compute_cooccurrence_drift(posts_df, min_count=2),
        [("a", date(2024, 3, 11), 0, 50_000, 1, 0.0)],
    )
    assert_rows_equal(
        related.build_related_tag_report(posts_df, min_count=2), [("a", 2, ["a"])]
    )


def test_drift_deduplicates_cooccurring_tags_across_short_long_and_edge_case_posts(
    spark,
):
    rare_tags_text = " ".join(f"#once{i}" for i in range(LONG_BASKET_THRESHOLD))
    texts_by_day = {
        "2024-03-04": ["#a #b #b #A", "#a #b", "#solo", None, "", "#"],
        "2024-03-11": [f"#a #b #A {rare_tags_text}", "#b, #a #z", "#solo #solo"],
        "2024-03-18": ["#b"],
        "2024-03-25": ["#a #b"],
        None: ["#solo #solo #a"],
    }
    rows = [
        post(text, time=day, post_id=1)
        for day, texts in texts_by_day.items()
        for text in texts
    ]
    second_week_drift = (
        date(2024, 3, 11),
        2,
        LONG_BASKET_THRESHOLD + 1,
        0,
        2 / (LONG_BASKET_THRESHOLD + 3),
    )
    expected = [
        ("a", *second_week_drift),
        ("b", *second_week_drift),
        ("b", date(2024, 3, 18), 0, 0, LONG_BASKET_THRESHOLD + 3, 0.0),
        ("b", date(2024, 3, 25), 0, 1, 0, 0.0),
        ("solo", date(2024, 3, 11), 0, 0, 0, None),
    ]
    assert_rows_equal(
        related.compute_cooccurrence_drift(
            make_posts_df(spark, rows * 2), min_count=10
        ),
        expected,
    )
    assert_rows_equal(related.compute_cooccurrence_drift(make_posts_df(spark, [])), [])


def test_drift_shuffles_each_unordered_pair_once_and_skips_pruning_short_baskets(spark):
    posts_df = make_posts_df(
        spark, [post("#a #b #x #y", time="2024-03-04"), post("#a #b")]
    )
    with mock.patch.object(
        related, "_weekly_pairs", wraps=related._weekly_pairs
    ) as weekly_pairs_spy:
        related.compute_cooccurrence_drift(posts_df, min_count=2)
    with mock.patch.object(related, "thinned", wraps=related.thinned) as prune_spy:
        pairs_df = related._weekly_pairs(*weekly_pairs_spy.call_args.args)
    assert_rows_equal(
        pairs_df.select("tag_a", "tag_b"),
        [tuple(tags) for tags in ("aa", "ab", "ax", "ay", "bb", "bx", "by")],
    )
    assert all(call.args[0].isEmpty() for call in prune_spy.call_args_list)


def test_frequent_itemsets_respect_max_size(spark):
    spam_text = " ".join(f"#t{i:02d}" for i in range(40))
    itemsets_df = itemsets.mine_tag_sets(
        make_posts_df_from_texts(spark, [spam_text] * 5 + ["#t00 #rare"] * 4),
        max_size=3,
    )
    assert_rows_equal(
        itemsets_df.groupBy("set_size").count(), [(1, 40), (2, 780), (3, 9880)]
    )


def test_growth_is_last_minus_first_over_verified_posts(spark):
    observations_by_user = {
        "ann": [(1, 100, True), (1, 90, True), (3, 150, True), (3, 160, True)],
        "bob": [(1, 500, True), (2, 900, True), (3, 480, True)],
        "cy": [(1, 1, False), (2, 10, True)],
        "dee": [(1, 1, False), (2, 2, False), (3, 3, None), (4, 5000, False)],
        "eve": [(None, 7, True), (1, 20, True), (2, 30, True)],
        "fay": [(1, None, True), (2, 30, True)],
        None: [(1, 1, True), (2, 9999, True)],
    }
    rows = [
        post(
            None,
            name,
            day and f"2020-04-0{day}",
            followers_count=count,
            verified=verified,
        )
        for name, observations in observations_by_user.items()
        for day, count, verified in observations
    ]
    ranking_df = growth.follower_growth(make_posts_df(spark, rows), gainers=4, active=2)
    assert_rows_equal(
        ranking_df,
        [(1, "ann", 70, 1), (2, "eve", 23, 0), (3, "cy", 0, 0), (4, "bob", -20, 0)],
    )


def test_activity_ranking_includes_null_screen_name(spark):
    rows = [post(name=name, verified=True, followers_count=1) for name in (None, "ann")]
    assert_rows_equal(
        growth.follower_growth(make_posts_df(spark, rows), active=1), [(1, "ann", 0, 0)]
    )


def test_gainers_are_compared_with_remaining_accounts(spark):
    rows = [
        post(
            text,
            name,
            f"2024-03-0{day}",
            verified=True,
            followers_count=day * daily_gain,
        )
        for name, daily_gain, text in [
            ("ann", 9, "#a"),
            ("bob", 2, "#a #b"),
            ("cy", 1, "#b"),
        ]
        for day in (1, 2)
    ]
    comparison_df = growth.count_gainer_tag_users(
        make_posts_df(spark, rows), gainers=1, min_count=1
    )
    assert_rows_equal(comparison_df, [("a", 1, 1, 1.0, 0.5), ("b", 0, 2, 0.0, 1.0)])


def test_follower_delta_overflow_returns_null(spark):
    extreme_counts = {"2024-03-04": -(2**63), "2024-03-05": 2**63 - 1}
    posts_df = make_posts_df(
        spark,
        [
            post(time=time, verified=True, followers_count=count)
            for time, count in extreme_counts.items()
        ],
    )
    assert_rows_equal(growth.follower_growth(posts_df), [(1, "ann", None, 1)])
    assert_rows_equal(
        followers.detect_follower_jumps(posts_df).select("jump"), [(None,)]
    )
    assert_rows_equal(
        followers.build_daily_series(posts_df).select("daily_change"),
        [(None,), (None,)],
    )


def test_robust_gain_ignores_single_outlier(spark):
    counts_by_user = {"ann": [0, 100, 101, 110, 111, 2**32], "bob": [1, 2, 3, 4, 900]}
    rows = [
        post(None, name, f"2024-03-0{day}", verified=True, followers_count=count)
        for name, counts in counts_by_user.items()
        for day, count in enumerate(counts, start=1)
    ]
    assert_rows_equal(
        followers.rank_robust_gainers(make_posts_df(spark, rows)), [(1, "ann", 11)]
    )


def test_post_adoption_window_bounds_are_inclusive(spark):
    counts_by_time = {
        "2024-03-04 12:00": 10,
        "2024-03-11 12:00": 25,
        "2024-03-11 12:00:01": 999,
    }
    posts_df = make_posts_df(
        spark,
        [
            post("#a", time=time, followers_count=count)
            for time, count in counts_by_time.items()
        ],
    )
    assert_rows_equal(
        followers.compute_change_after_adoption(posts_df, min_count=1),
        [("a", 1, 15.0, 15.0)],
    )


def test_adoption_with_null_follower_count_uses_observations_from_other_days(spark):
    rows = [
        post(None, "busy", f"2024-02-01 10:{minute:02d}", followers_count=minute)
        for minute in range(60)
    ] * 5
    for name in ("busy", "", None):
        rows += [
            post("#early", name, "2024-01-30"),
            post("#a", name, None, followers_count=1),
            *(
                post(None, name, "2024-03-01", followers_count=count)
                for count in (90, 100, None)
            ),
            *[post("#a #a", name, "2024-03-04", post_id=7)] * 2,
            *(
                post("#a #late", name, "2024-03-08", followers_count=count)
                for count in (120, 130 if name else 150)
            ),
            post("", name, "2024-03-10"),
            post(None, name, "2024-03-20", followers_count=999),
        ]
    assert_rows_equal(
        followers.compute_change_after_adoption(
            make_posts_df(spark, rows), min_count=1
        ),
        [("a", 2, 40.0, 40.0)],
    )
    assert_rows_equal(
        followers.compute_change_after_adoption(make_posts_df(spark, []), min_count=1),
        [],
    )


def test_adoption_timeline_is_not_materialized(spark, sample_dir):
    with recorded_plans() as plans:
        followers.compute_change_after_adoption(load_posts(spark, sample_dir))
    # Only the popular tags and the histogram of follower changes are materialized.
    assert ["Window" in plan for plan in plans] == [False, True]


def test_trend_matches_substrings_and_averages_across_date_gaps(spark):
    rows = [
        post("#Vote", "ann", "2020-04-01 00:00:00", country_code="US"),
        post("#Vote again", "ann", "2020-04-01 23:59:59", country_code="US"),
        post("#Vote2024", "bob", "2020-04-01 12:00", place_type="US"),
        post("#vote", "cy", "2020-04-01 12:00", country_code="US"),
        post("#Vote", "cy", "2020-04-02 12:00", country_code="BR"),
        post("#Vote", "dee", "2020-04-02 13:00"),
        post("x#Vote", "ann", "2020-04-20", country_code="US"),
        post("#Vote", None, "2020-04-21", country_code="US"),
    ]
    expected = [
        (date(2020, 4, 1), 2, 2.0),
        (date(2020, 4, 20), 1, 1.5),
        (date(2020, 4, 21), 0, 1.0),
    ]
    assert_rows_equal(
        trends.compute_daily_trend(trends.matching_posts(make_posts_df(spark, rows))),
        expected,
    )


def test_trend_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    trend_df = trends.compute_daily_trend(
        trends.matching_posts(load_posts(spark, sample_dir))
    )
    scan_metadata = (
        trend_df._jdf.queryExecution().sparkPlan().collectLeaves().head().metadata()
    )
    assert "StringContains(text,#Vote)" in scan_metadata.apply("PushedFilters")
    assert "followers_count" not in scan_metadata.apply("ReadSchema")


def test_joined_and_inlined_watchlists_return_same_matches(spark, awkward_dir):
    posts_df = load_posts(spark, awkward_dir)
    terms_df = load_terms(spark, awkward_dir)
    expected = collect_rows(match_terms(posts_df, terms_df, "post_id", "text"))
    assert_rows_equal(
        match_terms(posts_df, terms_df, "post_id", "text", inline_terms=0), expected
    )


def test_non_broadcast_watchlist_join_excludes_text_column(
    spark, no_broadcast, awkward_dir
):
    posts_df = load_posts(spark, awkward_dir)
    terms_df = load_terms(spark, awkward_dir)
    with mock.patch.object(
        Lookup, "attach", autospec=True, side_effect=Lookup.attach
    ) as attach_spy:
        matches_df = match_terms(posts_df, terms_df, "post_id", "text", inline_terms=0)
    assert attach_spy.call_args.args[1].columns == ["row_no", "anchor"]
    assert_rows_equal(
        matches_df, collect_rows(match_terms(posts_df, terms_df, "post_id", "text"))
    )


def test_coordinated_pairs_match_posts_at_most_one_minute_apart(spark):
    time_by_user = {
        "ann": "2024-03-04 10:00:59",
        "bob": "2024-03-04 10:01:59",
        "cy": "2024-03-04 10:02:59.000001",
    }
    posts_df = make_posts_df(
        spark, [post("#a #b #c", name, time) for name, time in time_by_user.items()]
    )
    assert_rows_equal(
        account_pairs.find_coordinated_pairs(posts_df),
        [("ann", "bob", 3, at(time_by_user["ann"]), at(time_by_user["bob"]))],
    )


@pytest.mark.parametrize("threshold", [0.25, 0.4, 0.8])
def test_similar_pairs_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(2)
    tag_sets = {
        f"u{i:03d}": set(rng.sample(range(size + 9), size))
        for i, size in enumerate([2, 3, 4, 7, 15, 400] * 20)
    }
    posts_df = make_posts_df(
        spark,
        [
            post(" ".join(f"#t{tag}" for tag in tags), name)
            for name, tags in tag_sets.items()
        ],
    )
    expected = [
        (a, b, len(tag_sets[a] & tag_sets[b]), similarity)
        for a, b in combinations(
            [name for name in tag_sets if len(tag_sets[name]) >= 3], 2
        )
        if (
            similarity := len(tag_sets[a] & tag_sets[b])
            / len(tag_sets[a] | tag_sets[b])
        )
        >= threshold
    ]
    assert_rows_equal(account_pairs.find_similar_pairs(posts_df, threshold), expected)


def test_field_inventory_infers_json_types_and_keeps_last_value_of_duplicate_key(spark):
    line = r'{"n": 5, "q": "5", "r": 1, "r": null, "o": {"x": 1, "x": 2}, "s": "{\"a\\", "a": [], "": false}'
    inventory_df = build_field_inventory(
        spark.createDataFrame([(1, 0, line)], LINE_SCHEMA)
    )
    expected = {
        "n": "number",
        "q": "string",
        "r": "null",
        "o": "object",
        "s": "string",
        "a": "array",
        "": "boolean",
    }
    assert_rows_equal(inventory_df.select("field", "json_type"), list(expected.items()))
