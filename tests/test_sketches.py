"""Tests that sketch estimates stay within their documented error bounds."""

import random

import pytest

from tagtide.operators import sketches
from tagtide.plans.sql_views import POSTS_CTES
from tagtide.sources.tables import load_posts
from tests.builders import post, write_dataset
from tests.comparison import assert_rows_equal, collect_rows, run_sql

TAG_USES_CTE = f"{POSTS_CTES}, visit AS (FROM post_tag WHERE day IS NOT NULL AND screen_name IS NOT NULL)"


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    """Write a dataset with more accounts and tags than any sketch counts exactly, plus empty and null screen names."""
    rng = random.Random(5)
    posts = [
        post(
            f"#all #part{i % 3} #once{i} #skewed{int(rng.paretovariate(0.6))}",
            f"user{rng.randrange(50_000)}",
            f"2024-03-{rng.choice([4, 10, 11]):02d}",
            followers_count=int(rng.lognormvariate(5, 2)) - 1,
        )
        for i in range(60_000)
    ]
    edge_case_posts = [
        post("#nameless " * 1000, None, "2024-03-04"),
        post("#blank " * 1000, "", "2024-03-04"),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("crowd"), posts=posts + edge_case_posts
    )


@pytest.fixture(params=["crowd_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(estimates_by_key, exact_by_key, scale_by_key=None):
    assert estimates_by_key.keys() == exact_by_key.keys()
    for key, exact in exact_by_key.items():
        assert abs(estimates_by_key[key] - exact) <= max(
            1, 0.05 * (scale_by_key or exact_by_key)[key]
        ), key


def index_by_key(rows):
    return {row[:-1]: row[-1] for row in rows}


def test_daily_user_estimates_are_independent_of_duplicates_and_row_order(
    spark, crowd_dir
):
    posts_df = load_posts(spark, crowd_dir)
    expected = collect_rows(
        sketches.estimate_daily_users(posts_df.coalesce(1)).drop("post_count")
    )
    assert_rows_equal(
        sketches.estimate_daily_users(posts_df.union(posts_df).repartition(5)).drop(
            "post_count"
        ),
        expected,
    )


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    exact_counts = dict(
        run_sql(data_dir, f"{POSTS_CTES} SELECT tag, tag_count FROM counts")
    )
    total = sum(exact_counts.values())
    rows = collect_rows(
        sketches.estimate_heavy_hitters(load_posts(spark, data_dir).repartition(3))
    )
    assert {tag for tag, count in exact_counts.items() if count >= total / 1000} <= {
        tag for tag, _, _ in rows
    }
    for tag, estimate, reported_total in rows:
        assert (
            reported_total == total
            and exact_counts[tag] >= total / 2000
            and 0 <= estimate - exact_counts[tag] <= total / 2000
        )
