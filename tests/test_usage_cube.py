"""Tests that the usage cube is aggregated in partitions of bounded size."""

import re
from collections import defaultdict
from datetime import date
from itertools import product

from tagtide.operators import tag_profiles
from tests.builders import post, make_posts_df
from tests.comparison import assert_rows_equal, get_physical_plan


def test_partition_count_scales_with_tag_usage_and_counts_are_exact(spark, monkeypatch):
    monkeypatch.setattr(tag_profiles, "_CUBE_USES_PER_TASK", 20, raising=False)
    # Synthetic accounts.
    names = [f"u{i % 49}" for i in range(100)] + ["busy"] * 80 + [None] * 20
    authors = list(zip(names, ["US", None] * 100))
    posts = make_posts_df(
        spark,
        [
            post("#a #b", name, time="2024-03-05", country_code=code)
            for name, code in authors
        ],
    )
    names_by_cell = defaultdict(list)
    for (name, code), tag, all_countries, all_weeks in product(
        authors, ["a", "b", None], [False, True], [False, True]
    ):
        group_key = (
            tag,
            None if all_countries else code,
            None if all_weeks else date(2024, 3, 4),
        )
        names_by_cell[*group_key, tag is None, all_countries, all_weeks].append(name)

    cube = tag_profiles.build_usage_cube(posts, min_count=1)
    assert re.search(
        r"hashpartitioning\(tag#\d+, screen_name#\d+, 30\)", get_physical_plan(cube)
    )
    assert_rows_equal(
        cube,
        [
            (*cell, len(cell_names), len(set(cell_names) - {None}))
            for cell, cell_names in names_by_cell.items()
        ],
    )
