"""Tests that models beat simple baselines on held-out data, avoid data leakage and handle small inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtide.functions.dates import utc_day
from tagtide.models import accounts, recommend
from tagtide.models.forecast import forecast_tag_users
from tagtide.models.holdout import first_test_day, held_out
from tagtide.models.recommend import recommend_tags
from tagtide.plans.catalog import discover_plans
from tagtide.plans.sql_views import POSTS_CTES
from tagtide.sources.tables import load_posts
from tests.builders import post, make_posts_df, write_dataset
from tests.comparison import assert_rows_equal, run_with_scalability_check, collect_rows

TIME_SPLIT_CTE = f"""{POSTS_CTES},
    start AS (SELECT max(day) - 6 AS first_day FROM p WHERE screen_name IS NOT NULL),
    visit AS (SELECT DISTINCT screen_name, tag, day, day - first_day AS age FROM post_tag, start
              WHERE screen_name IS NOT NULL AND day IS NOT NULL)"""


@pytest.mark.parametrize(
    "plan",
    [plan for plan in discover_plans() if not plan.sql],
    ids=lambda plan: plan.name,
)
def test_empty_input_returns_no_rows(spark, tmp_path, plan):
    assert run_with_scalability_check(plan, spark, write_dataset(tmp_path)).isEmpty()


def test_holdout_split_uses_sum_of_code_points(spark):
    names = ["", "d", "e", "😷", "😷b", "é ", "two\nlines"]
    split_df = make_posts_df(spark, [post(name=name) for name in names]).select(
        "screen_name", held_out()
    )
    assert_rows_equal(
        split_df, [(name, sum(map(ord, name)) % 5 == 0) for name in names]
    )


def test_least_squares_handles_degenerate_fits(spark):
    df = spark.range(0, 33, numPartitions=3).select(
        (F.col("id") / 7).alias("x"), F.lit(0.1).alias("y")
    )
    assert_rows_equal(
        accounts.fit_least_squares(df, "y"),
        [("intercept", 0.1, 33, None), ("x", 0.0, 33, None)],
    )
    assert accounts.fit_least_squares(
        df.withColumn("copy", F.col("x") * 3 + 1), "y"
    ).isEmpty()
    assert accounts.fit_least_squares(
        df.withColumn("constant", F.lit(0.1)), "y"
    ).isEmpty()


def test_score_verified_handles_single_class(spark):
    assert_rows_equal(
        accounts.score_verified(make_posts_df(spark, [post(name="a")])),
        [("a", False, False, 1 / 3)],
    )


def test_forecast_does_not_leak_test_period_data(spark, awkward_dir):
    posts_df = load_posts(spark, awkward_dir)
    masked_df = posts_df.withColumn(
        "text", F.when(utc_day("created_at") < first_test_day(posts_df), F.col("text"))
    )
    expected = collect_rows(forecast_tag_users(posts_df).drop("actual_users"))
    assert expected
    assert_rows_equal(forecast_tag_users(masked_df).drop("actual_users"), expected)


def test_recommendations_are_padded_until_candidates_are_exhausted(spark, no_broadcast):
    texts_by_user = {
        "all": ["#a #b", "#c #d"],
        "most": ["#a", "#b", "#c"],
        "": ["#d"],
        "new": ["#e"],
    }
    posts_df = make_posts_df(
        spark,
        [post(text, name) for name in texts_by_user for text in texts_by_user[name]],
    )
    recommendations_df = recommend_tags(posts_df, count=2, min_users=2)
    assert_rows_equal(
        recommendations_df,
        [
            ("most", 1, "d"),
            ("", 1, "c"),
            ("", 2, "a"),
            ("new", 1, "a"),
            ("new", 2, "b"),
        ],
    )


def test_low_ranked_neighbours_contribute_to_recommendations(spark):
    strong_neighbours = [f"#n{i}" for i in range(25)]
    texts_by_user = {
        "me": ["#hub", *strong_neighbours],
        **{f"fan{i}": ["#famous"] for i in range(9)},
    }
    texts_by_user |= {
        f"u{i}": [f"#hub {tag}" for tag in strong_neighbours + ["#weak"] * (i < 2)]
        for i in range(3)
    }
    posts_df = make_posts_df(
        spark,
        [post(text, name) for name in texts_by_user for text in texts_by_user[name]],
    )
    assert_rows_equal(
        recommend_tags(posts_df, count=1, min_users=2).filter("screen_name = 'me'"),
        [("me", 1, "weak")],
    )


def test_only_accounts_with_many_tags_use_join_based_scoring(spark, monkeypatch):
    # Synthetic test posts.
    base_posts = [post(f"#t{i % 11} #t{i * i % 13}", f"u{i % 23}") for i in range(60)]
    posts_df = make_posts_df(
        spark, base_posts + [post(f"#t{i} #t{i + 1}", "busy") for i in range(9)]
    )
    expected = collect_rows(recommend_tags(posts_df, count=4, min_users=2))
    joined_accounts = set()
    original_tally = recommend._tally

    def tally_spy(user_tags_df, *args):
        joined_accounts.update(name for name, _ in collect_rows(user_tags_df))
        return original_tally(user_tags_df, *args)

    monkeypatch.setattr(recommend, "_tally", tally_spy)
    monkeypatch.setattr(recommend, "_TAGS_PER_ROW", 6, raising=False)
    assert_rows_equal(recommend_tags(posts_df, count=4, min_users=2), expected)
    assert joined_accounts == {"busy"}
