"""Tests that sketch-based estimates match the exact values within their error bounds."""

import math

import pytest

from tests.comparison import run_sql
from waymark.plans.customers.queries import approx_active_customers
from waymark.plans.market.queries import approx_employers_per_skill
from waymark.plans.process.queries import approx_approval_wait
from waymark.sql_definitions import get_sql_definition


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_estimated_and_exact_rows(
    approx_df, sql_name: str, data_dir: str, *key_columns: str
) -> list[tuple[dict, dict]]:
    estimated, exact = (
        {tuple(row[column] for column in key_columns): row for row in table.to_pylist()}
        for table in (
            approx_df.toArrow(),
            run_sql(get_sql_definition(sql_name), data_dir),
        )
    )
    assert estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def assert_close_counts(pairs: list[tuple[dict, dict]], column: str) -> None:
    for estimated, exact in pairs:
        assert estimated[column] == pytest.approx(exact[column], rel=0.05, abs=2)


def test_approx_active_customers_within_tolerance(spark, data_dir):
    pairs = pair_estimated_and_exact_rows(
        approx_active_customers(spark, data_dir),
        "exact_active_customers",
        data_dir,
        "activity_date",
    )
    for column in ("customers_1d", "customers_7d", "customers_28d"):
        assert_close_counts(pairs, column)


def test_approx_employers_per_skill_within_tolerance(spark, data_dir):
    approx_df = approx_employers_per_skill(spark, data_dir)
    assert_close_counts(
        pair_estimated_and_exact_rows(
            approx_df, "exact_employers_per_skill", data_dir, "skill", "region"
        ),
        "companies",
    )


def test_approx_approval_wait_percentiles_within_rank_error(spark, data_dir):
    approx_df = approx_approval_wait(spark, data_dir)
    for estimated, exact in pair_estimated_and_exact_rows(
        approx_df, "sorted_approval_waits", data_dir, "doc_type", "approval_quarter"
    ):
        waits = exact["hours"]
        assert estimated["documents"] == len(waits)
        for percentile in (50, 90, 99):
            lower_bound = waits[
                max(0, math.floor((percentile - 1) / 100 * len(waits)) - 1)
            ]
            upper_bound = waits[
                min(len(waits) - 1, math.ceil((percentile + 1) / 100 * len(waits)))
            ]
            assert (
                lower_bound - 1e-9
                <= estimated[f"p{percentile}_hours"]
                <= upper_bound + 1e-9
            )
