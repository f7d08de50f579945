"""Tests that every plan with a reference SQL query matches DuckDB's result for that query."""

from pathlib import Path

import pytest

from tagtide.plans.catalog import discover_plans
from tests.comparison import assert_matches_sql, run_with_scalability_check

parametrize_sql_plans = pytest.mark.parametrize(
    "plan", [plan for plan in discover_plans() if plan.sql], ids=lambda plan: plan.name
)


def test_plans_have_unique_names_and_are_documented():
    plans = discover_plans()
    documentation = (Path(__file__).parents[1] / "docs" / "plans.md").read_text("utf-8")
    assert len(plans) == len({plan.name for plan in plans})
    assert not [
        plan.name
        for plan in plans
        if f"| `{plan.name}` | {plan.summary} |" not in documentation
    ]


@parametrize_sql_plans
def test_matches_sql_on_sample_data(spark, sample_dir, plan):
    assert_matches_sql(
        run_with_scalability_check(plan, spark, sample_dir), plan.sql, sample_dir
    )


@parametrize_sql_plans
def test_matches_sql_on_edge_case_data_without_broadcast(
    spark, no_broadcast, awkward_dir, plan
):
    assert_matches_sql(plan.run(spark, awkward_dir), plan.sql, awkward_dir)
