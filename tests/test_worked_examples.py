"""Operator tests on small inputs with hand-computed expected results. 2024-03-04 is a Monday."""

from datetime import date

from tagtide.operators import (
    accounts,
    charts,
    coverage,
    followers,
    growth,
    hashtags,
    itemsets,
    tag_profiles,
    tag_series,
    trends,
)
from tagtide.operators.baskets import build_popular_baskets, build_post_tag_pairs
from tagtide.operators.mentions import rank_most_mentioned, build_tag_cascades
from tagtide.operators.related import (
    build_related_tag_report,
    build_top_tags_report,
    rank_report_tags,
)
from tagtide.operators.spelling import find_misspellings
from tagtide.operators.watchlist import compute_watchlist_trends
from tagtide.sources.json_lines import read_posts_with_quotes
from tagtide.sources.tables import TERM_SCHEMA
from tests.builders import (
    at,
    make_feed_df,
    post,
    make_posts_df,
    make_posts_df_from_texts,
    write_lines,
)
from tests.comparison import assert_rows_equal, collect_rows


def march_date(day):
    return date(2024, 3, day)


def make_post_on_day(day, text=None, name="ann", clock="12:00", **fields):
    return post(text, name, day and f"2024-03-{day:02d} {clock}", **fields)


def make_follower_snapshot(day, name, followers_count):
    return make_post_on_day(
        day, None, name, verified=True, followers_count=followers_count
    )


def test_hashtag_positions_count_all_tokens(spark):
    occurrences = hashtags.extract_hashtag_occurrences(
        make_posts_df_from_texts(spark, ["hi\t#a, x#b #!! ##c #a", None])
    )
    assert_rows_equal(occurrences, [(2, "a", False), (5, "#c", True), (6, "a", True)])


def test_tag_usage_counts_occurrences_posts_and_accounts_separately(spark):
    posts = make_posts_df(spark, [post("#a #a! #A"), post("#a"), post("#a #b.", None)])
    assert_rows_equal(
        hashtags.tag_usage(posts),
        [("a", 4, 3, 3, 1), ("A", 1, 1, 1, 1), ("b", 1, 0, 1, 0)],
    )


def test_baskets_preserve_order_and_repeats_and_pairs_preserve_duplicate_posts(spark):
    posts = make_posts_df(
        spark,
        [
            post("#b #a #rare #b", post_id=1),
            *[post("#a #b!", post_id=2)] * 2,
            post("#a,"),
        ],
    )
    assert_rows_equal(
        build_popular_baskets(posts, "post_id", min_count=2),
        [(1, ["b", "a", "b"]), (2, ["a"]), (2, ["a"])],
    )
    assert_rows_equal(
        build_post_tag_pairs(posts, 2),
        [(1, a, b) for a in "ab" for b in "ab"] + [(2, "a", "a")] * 2,
    )


def test_case_variants_and_thresholds(spark):
    counts = spark.createDataFrame(
        [("Été", 10), ("été", 10), ("ÉTÉ", 9), ("lone", 171)],
        "tag string, tag_count long",
    )
    assert_rows_equal(
        hashtags.find_case_variants(counts),
        [("été", ["ÉTÉ", "Été", "été"], 29, "Été", 10)],
    )
    assert_rows_equal(
        hashtags.summarize_thresholds(counts),
        [(1, 4, 200, 1.0), (10, 3, 191, 0.955), (100, 1, 171, 0.855)],
    )


def test_misspellings_require_edit_distance_one_min_length_five_and_10x_count(
    spark, no_broadcast
):
    long_prefix = "x" * 80
    canonical_counts = {
        "storm": 100,
        "stork": 100,
        "stormy": 1000,
        "rain": 500,
        f"{long_prefix}ab": 10,
    }
    typo_counts = {
        "stor😀": 1,
        "strm": 10,
        "Storm": 11,
        "sotrm": 1,
        "rains": 1,
        f"{long_prefix}b": 1,
        f"{long_prefix}ba": 1,
    }
    counts = spark.createDataFrame(
        [*canonical_counts.items(), *typo_counts.items()], "tag string, tag_count long"
    )
    expected = [
        ("stor😀", 1, "stork", 100),
        ("strm", 10, "storm", 100),
        ("storm", 100, "stormy", 1000),
    ]
    assert_rows_equal(
        find_misspellings(counts),
        [*expected, (f"{long_prefix}b", 1, f"{long_prefix}ab", 10)],
    )


def test_activity_ranking_sorts_null_screen_name_first_on_ties(spark):
    posts = make_posts_df(
        spark, [post(name=name) for name in ["b", "b", None, None, "a", "a", "c", "d"]]
    )
    assert_rows_equal(
        accounts.build_activity_ranking(posts, 2),
        [(1, None, 2, 0.25), (2, "a", 2, 0.25)],
    )


def test_account_profiles(spark):
    ann_posts = [
        make_post_on_day(1, "#y #x", country_code="US"),
        make_post_on_day(3, country_code="BR"),
        make_post_on_day(4, verified=True),
        make_post_on_day(4),
        make_post_on_day(None),
    ]
    posts = make_posts_df(
        spark,
        [
            *ann_posts,
            make_post_on_day(None, name="bob"),
            make_post_on_day(1, name=None),
        ],
    )
    expected = [
        ("ann", 5, 3, 2, True, 2, "x", "BR"),
        ("bob", 1, 0, 0, False, 0, None, None),
    ]
    assert_rows_equal(accounts.build_account_profiles(posts), expected)


def test_verification_periods_prefer_true_on_ties_and_skip_nulls(spark):
    flags = [(1, False), (2, False), (2, True), (3, None), (4, True), (5, False)]
    periods = accounts.build_verification_periods(
        make_posts_df(
            spark, [make_post_on_day(day, verified=flag) for day, flag in flags]
        )
    )
    march_1, march_2, march_5 = (at(f"2024-03-0{day} 12:00") for day in (1, 2, 5))
    expected = [
        (march_1, march_2, False, 1),
        (march_2, march_5, True, 3),
        (march_5, None, False, 1),
    ]
    assert_rows_equal(periods.drop("screen_name"), expected)


def test_retention_includes_inactive_weeks(spark):
    posts = make_posts_df(
        spark,
        [
            make_post_on_day(10),
            make_post_on_day(4, name="bob"),
            make_post_on_day(18),
            make_post_on_day(19),
            make_post_on_day(11, name="cy"),
        ],
    )
    first_cohort = [
        (march_date(4), 0, 2, 2, 1.0),
        (march_date(4), 1, 2, 0, 0.0),
        (march_date(4), 2, 2, 1, 0.5),
    ]
    assert_rows_equal(
        accounts.retention(posts),
        [*first_cohort, (march_date(11), 0, 1, 1, 1.0), (march_date(11), 1, 1, 0, 0.0)],
    )


def test_weekly_movers(spark):
    counts = {"ann": (0, 5), "bob": (10, 15), "cy": (8, 2), "di": (7, 7)}
    rows = [
        make_follower_snapshot(day, name, count)
        for name in counts
        for day, count in zip((4, 10), counts[name])
    ]
    movers = followers.rank_weekly_movers(
        make_posts_df(spark, [*rows, make_follower_snapshot(11, "di", 900)]), limit=1
    )
    assert_rows_equal(
        movers,
        [
            (march_date(4), "up", 1, "ann", 5, None),
            (march_date(4), "down", 1, "cy", -6, -0.75),
        ],
    )


def test_follower_gain_by_activity(spark):
    rows = [
        make_follower_snapshot(1, "ann", 1),
        make_follower_snapshot(2, "ann", 8),
        make_post_on_day(3),
        make_follower_snapshot(1, "bob", 5),
        make_follower_snapshot(2, "bob", 3),
    ]
    posts = make_posts_df(
        spark,
        [
            *rows,
            make_follower_snapshot(1, "cy", 4),
            make_follower_snapshot(1, "di", None),
        ],
    )
    assert_rows_equal(
        growth.summarize_gain_by_activity(posts),
        [(1, 1, 0.0, 0.0, 0.0), (2, 2, 2.5, 2.5, 0.5)],
    )


def test_mentions_are_ranked_by_distinct_authors_and_ties_share_rank(spark):
    records = [
        ("@cy, @cy @di x@eve @!", "ann"),
        ("@cy", "ann"),
        ("@cy @di @bob @Ann", "bob"),
        ("@eve", None),
    ]
    posts = make_posts_df(
        spark,
        [
            *(post(*record) for record in records),
            make_follower_snapshot(1, "cy", 5),
            make_follower_snapshot(2, "cy", 9),
        ],
    )
    assert_rows_equal(
        rank_most_mentioned(posts),
        [(1, "cy", 2, 3, 4), (1, "di", 2, 2, None), (3, "Ann", 1, 1, None)],
    )


def test_cascade_source_is_most_recently_referenced_earlier_adopter(
    spark, no_broadcast, tmp_path
):
    records = [
        (1, "ann", "#t", None),
        (1, "7", "#t @ann", None),
        (2, "bob", "#t", {"screen_name": "ann"}),
        (1, "cy", "@ann", None),
        (2, "cy", "@bob", None),
        (3, "cy", "#t", None),
        (4, "cy", "#t @ann", None),
        (4, "di", "#t @cy @bob", None),
        (5, "eve", "#t", {"screen_name": 7}),
        (5, "fay", "#t", '{"screen_name": "ann"}'),
    ]
    keys = ("created_at", "screen_name", "text", "quoted")
    path = write_lines(
        tmp_path / "posts.json",
        [dict(zip(keys, (f"2024-03-0{day}", *rest))) for day, *rest in records],
    )
    cascades = build_tag_cascades(read_posts_with_quotes(spark, path)).drop(
        "tag", "adopted_at"
    )
    ann_cascade = [
        ("ann", None, 0),
        ("bob", "ann", 1),
        ("cy", "bob", 2),
        ("di", "bob", 2),
    ]
    singletons = [(name, None, name, 0, 1) for name in ("7", "eve", "fay")]
    assert_rows_equal(
        cascades,
        [(name, source, "ann", depth, 4) for name, source, depth in ann_cascade]
        + singletons,
    )


def test_daily_volume_and_trend_series(spark):
    geotagged_posts = [
        make_post_on_day(4, "#Vote", country_code="US"),
        make_post_on_day(4, "hi", "bob", place_type="US"),
    ]
    posts = make_posts_df(
        spark,
        [
            *geotagged_posts,
            make_post_on_day(None, "#Vote", place_type="US"),
            make_post_on_day(4, "#Vote", None),
            make_post_on_day(5, "#Vote"),
        ],
    )
    expected = [
        (march_date(4), 3, 2, 2, 1, 0.5),
        (march_date(5), 1, 1, 0, 0, None),
        (None, 1, 1, 1, 1, 1.0),
    ]
    assert_rows_equal(trends.compute_daily_volume(posts), expected)
    series = charts.build_trend_series(
        trends.compute_daily_trend(posts.filter("post_id < 4"))
    )
    assert_rows_equal(
        series, [(1, None, None, 1, 1.0), (2, march_date(4), "03-04", 2, 1.5)]
    )


def test_calendar_trend_fills_missing_days_with_zero(spark):
    trend = trends.compute_calendar_trend(
        make_posts_df(
            spark,
            [
                make_post_on_day(1),
                make_post_on_day(1, name="bob"),
                make_post_on_day(2),
                make_post_on_day(5),
                make_post_on_day(None),
            ],
        ),
        days=2,
    )
    expected_by_day = [(2, 2.0, 2), (1, 1.5, 2), (0, 0.5, 1), (0, 0.0, 0), (1, 0.5, 1)]
    assert_rows_equal(
        trend,
        [(march_date(day), *values) for day, values in enumerate(expected_by_day, 1)],
    )


def test_local_day_trend_handles_daylight_saving_time(spark):
    posts = make_posts_df(
        spark,
        [
            make_post_on_day(10, clock="05:00"),
            make_post_on_day(11, name="bob", clock="03:59"),
            make_post_on_day(11, clock="04:00"),
        ],
    )
    expected = [
        (march_date(10), at("2024-03-10 05:00"), 2, 2.0),
        (march_date(11), at("2024-03-11 04:00"), 1, 1.5),
    ]
    assert_rows_equal(
        trends.compute_local_day_trend(posts, "America/New_York"), expected
    )


def test_country_is_forward_filled_but_not_backfilled(spark):
    ann_posts = [
        make_post_on_day(1, "#Vote"),
        make_post_on_day(2, country_code="US"),
        make_post_on_day(3, "#Vote"),
        make_post_on_day(4, country_code="BR"),
        make_post_on_day(4, country_code="US"),
    ]
    posts = make_posts_df(
        spark,
        [
            *ann_posts,
            make_post_on_day(5, "#Vote"),
            make_post_on_day(3, "#Vote", "bob", country_code="BR", place_type="US"),
        ],
    )
    assert_rows_equal(
        trends.compute_forward_filled_country_trend(posts), [(march_date(3), 2, 1, 2.0)]
    )


def test_watchlist_trends_match_terms_literally(spark):
    terms = spark.createDataFrame(
        [(1, "5%", None), (2, "5%", "US"), (3, "a.c", None), (4, None, None)],
        TERM_SCHEMA,
    )
    posts = make_posts_df(
        spark,
        [
            make_post_on_day(1, "5% 5% abc"),
            make_post_on_day(1, "15%", "bob", place_type="US"),
            make_post_on_day(3, "5%"),
            make_post_on_day(3, "50"),
        ],
    )
    expected = [
        (1, march_date(1), 2, 2.0),
        (1, march_date(3), 1, 1.5),
        (2, march_date(1), 1, 1.0),
    ]
    assert_rows_equal(compute_watchlist_trends(posts, terms), expected)


def test_tag_country_trends_adoption_curve_and_lifecycle(spark):
    tag_uses = [(1, None), (1, "bob"), (3, "bob"), (3, "ann"), (4, None)]
    posts = make_posts_df(
        spark,
        [
            make_post_on_day(day, "#t #t!", name, country_code="US")
            for day, name in tag_uses
        ]
        + [make_post_on_day(None, "#t")],
    )
    expected_trend = [
        (march_date(1), 1, 1.0),
        (march_date(3), 2, 1.5),
        (march_date(4), 0, 1.0),
    ]
    assert_rows_equal(
        tag_series.compute_trends_by_country(posts),
        [("t", "US", *row) for row in expected_trend],
    )
    assert_rows_equal(
        tag_series.compute_adoption_curve(posts),
        [("t", march_date(1), 1, 0, 1), ("t", march_date(3), 1, 1, 2)],
    )
    expected_lifecycle = (
        "t",
        at("2024-03-01 12:00"),
        at("2024-03-04 12:00"),
        "bob",
        3,
        march_date(1),
        2,
    )
    assert_rows_equal(tag_series.summarize_tag_lifecycle(posts), [expected_lifecycle])


def test_daily_top_tags_include_previous_day_rank_beyond_limit(spark):
    posts = make_posts_df(
        spark,
        [
            make_post_on_day(1, "#c #b #a"),
            make_post_on_day(2, "#c #d"),
            make_post_on_day(4, "#c"),
        ],
    )
    expected = [
        (march_date(1), 1, "a", 1, None),
        (march_date(2), 1, "c", 1, 3),
        (march_date(4), 1, "c", 1, None),
    ]
    assert_rows_equal(tag_series.rank_daily_top_tags(posts, limit=1), expected)


def test_burst_requires_at_least_three_times_baseline(spark):
    baseline_posts = [make_post_on_day(1, "#early", name) for name in "abc"]
    baseline_posts += [
        make_post_on_day(1, "#edge #flat"),
        make_post_on_day(2, "#edge #flat"),
        make_post_on_day(2, "#flat", "b"),
    ]
    posts = make_posts_df(
        spark,
        baseline_posts
        + [make_post_on_day(3, "#edge #flat #new", name) for name in "abc"],
    )
    expected = [
        ("edge", march_date(3), 3, 1.0, 2.0),
        ("new", march_date(3), 3, 0.0, 4.0),
    ]
    assert_rows_equal(tag_series.detect_bursts(posts, min_users=3, days=2), expected)


def test_correlation_is_null_for_constant_series(spark):
    posts = make_posts_df(
        spark,
        [
            make_post_on_day(1, "#a #c"),
            make_post_on_day(2, "#b #c"),
            make_post_on_day(9, "#a #b #c"),
        ],
    )
    expected = [("a", "b", -0.5, 1), ("a", "c", None, 2), ("b", "c", None, 2)]
    assert_rows_equal(
        tag_series.compute_trend_correlations(posts, min_count=1), expected
    )


def test_reach_sums_latest_non_null_follower_count_per_account(spark):
    rows = [
        make_post_on_day(1, "#t #t", followers_count=50),
        make_post_on_day(2, followers_count=7),
        make_post_on_day(3),
    ]
    rows += [make_post_on_day(1, "#t #t", "bob"), make_post_on_day(1, "#t", None)]
    assert_rows_equal(
        tag_profiles.summarize_tag_audience(make_posts_df(spark, rows)),
        [("t", 2, 7, "ann", 0.5)],
    )


def test_top_tags_by_country_and_country_adoption_order(spark):
    records = [
        (1, "#t", "ann", "US"),
        (4, "#t", "bob", "US"),
        (2, "#t #a", "cy", "BR"),
        (2, "#t #a", "di", "BR"),
    ]
    rows = [
        make_post_on_day(day, text, name, country_code=code)
        for day, text, name, code in [*records, (1, "hi", "eve", "US")]
    ]
    posts = make_posts_df(spark, rows)
    assert_rows_equal(
        tag_profiles.rank_tags_by_country(posts, limit=1),
        [("US", 1, "t", 2, 5 / 6), ("BR", 1, "a", 2, 2.5)],
    )
    spread = tag_profiles.compute_country_spread(posts, min_accounts=2).drop(
        "reached_at"
    )
    assert_rows_equal(
        spread, [("t", 1, "BR", 0.0), ("t", 2, "US", 48.0), ("a", 1, "BR", 0.0)]
    )


def test_context_words_are_ranked_by_jaccard_similarity(spark):
    posts = make_posts_df_from_texts(
        spark,
        ["#t Rain! rain the @x", "#t the https://x.example", "#t", "the #rare", "the"],
    )
    assert_rows_equal(
        tag_profiles.rank_context_words(posts, min_count=2),
        [("t", 1, "the", 2, 0.4), ("t", 2, "rain", 1, 1 / 3)],
    )


def test_all_tags_subtotal_counts_each_post_once(spark):
    cube = tag_profiles.build_usage_cube(
        make_posts_df(
            spark,
            [
                make_post_on_day(4, "#a #b", country_code="US"),
                make_post_on_day(None, "#a", None),
            ],
        ),
        1,
    )
    by_country = cube.filter("all_weeks AND NOT all_countries").select(
        "tag", "country_code", "post_count"
    )
    assert_rows_equal(
        by_country,
        [
            ("a", "US", 1),
            ("b", "US", 1),
            (None, "US", 1),
            ("a", None, 1),
            (None, None, 1),
        ],
    )
    assert_rows_equal(
        cube.filter("all_tags AND all_countries AND all_weeks"),
        [(None, None, None, True, True, True, 2, 1)],
    )


def test_association_rules_require_at_least_50_percent_confidence(spark):
    posts = make_posts_df_from_texts(
        spark, ["#a #b", "#b #a #a", "#a", "#a", "#a", "#b", "#b", "#c", "untagged"]
    )
    rules = itemsets.derive_association_rules(
        itemsets.mine_tag_sets(posts, max_size=2, min_support=2)
    )
    assert_rows_equal(rules, [("b", "a", 2, 0.5, 0.8)])


def test_collection_gaps_are_at_least_one_hour(spark):
    posts = make_posts_df(
        spark,
        [
            make_post_on_day(1, clock=clock)
            for clock in ("10:30", "11:29:59", "12:29:59")
        ]
        + [make_post_on_day(None)],
    )
    assert_rows_equal(
        coverage.find_collection_gaps(posts),
        [(at("2024-03-01 11:29:59"), at("2024-03-01 12:29:59"), 1.0)],
    )


def test_lateness_is_measured_from_end_of_hourly_window(spark):
    late_messages = [
        make_post_on_day(1, clock=clock, delivery=2) for clock in ("10:59", "11:00")
    ]
    feed = make_feed_df(
        spark,
        [
            make_post_on_day(1, delivery=1),
            *late_messages,
            make_post_on_day(None, delivery=1),
        ],
    )
    assert_rows_equal(
        coverage.summarize_lateness(feed, [0, 1, 2]),
        [(0, 3, 0.75), (1, 2, 0.5), (2, 1, 0.25)],
    )


def test_hashtag_report_default_threshold_and_limit(spark):
    counts = {f"t{i:03d}": 1000 for i in range(520)} | {"t000": 1001, "zero": 999}
    posts = make_posts_df_from_texts(
        spark,
        [f"#{tag} " * (count - 1) for tag, count in counts.items()]
        + ["#" + " #".join(counts)],
    )
    expected_tags = ["t000", *(f"t{i:03d}" for i in range(519, 20, -1))]
    expected_related = " ".join(sorted(counts)[:-1])
    for report in (build_related_tag_report(posts), build_top_tags_report(posts)):
        assert_rows_equal(
            rank_report_tags(report),
            [
                (rank, tag, counts[tag], expected_related)
                for rank, tag in enumerate(expected_tags, 1)
            ],
        )


def test_follower_report_default_limits(spark):
    names = [f"u{i:04d}" for i in range(1100)]
    rows = [
        make_follower_snapshot(day, name, day * (i // 2))
        for i, name in enumerate(names)
        for day in (1, 2)
    ]
    ranking = sorted(collect_rows(growth.follower_growth(make_posts_df(spark, rows))))
    assert ranking[:2] == [(1, "u1098", 549, 0), (2, "u1099", 549, 0)] and ranking[
        -1
    ] == (1000, "u0101", 50, 1)
    assert sum(is_active for *_, is_active in ranking) == 900
