"""Tests for the process and customer reports against hand-calculated results."""

from datetime import date
from decimal import Decimal

from tests.builders import day, make_df
from tests.comparison import assert_same_rows, collect_sorted_rows
from waymark.plans.customers import history
from waymark.plans.cycles.timeline import MILESTONES
from waymark.plans.process import progress, speed
from waymark.sources.catalog import SCHEMAS

JUNE = date(2021, 6, 1)


def timeline(spark, *cycles: dict):
    """Build a timeline DataFrame from ``{event: day offset}`` dicts. Cycles default to interested, created on day 0."""
    timestamp_ddl = ", ".join(
        f"{column} timestamp_ntz" for column in progress.EVENTS.values()
    )
    rows = [
        {
            "sales_stage_id": stage_id,
            "segment": "all",
            "new_has_interest": cycle.get("interest", True),
        }
        | {"sales_creation_date": day(0)}
        | {
            column: day(cycle[event])
            for event, column in progress.EVENTS.items()
            if event in cycle
        }
        for stage_id, cycle in enumerate(cycles)
    ]
    return make_df(
        spark,
        f"sales_stage_id bigint, segment string, new_has_interest boolean, {timestamp_ddl}",
        rows,
    )


def test_step_durations_keep_negatives_and_exclude_steps_missing_a_milestone(spark):
    cycles = timeline(
        spark,
        {"call_report": -1},
        {"call_report": 1},
        {"call_report": 11, "schedule": 20},
    )
    assert_same_rows(
        collect_sorted_rows(speed.compute_step_durations(cycles)),
        [(date(2021, 4, 1), "call_report", 3, 1, 11 / 3, 1.0, 9.0)],
    )


def test_sla_deadline_is_inclusive_and_closed_cycles_are_exempt(spark):
    met = {"call_report": 5.4}
    late = {"call_report": 5.5}
    overdue = {}
    pending = {"created": 1}
    cycles = timeline(spark, met, late, overdue, pending, {"termination": 1})
    result = speed.compute_sla_compliance(
        cycles, {"call_report": 5}, report_date=day(6).date()
    )
    assert_same_rows(
        collect_sorted_rows(result), [(JUNE, "call_report", 1, 1, 1, 1, 1 / 3)]
    )


def test_open_and_terminated_cycles_stay_at_risk_until_censored(spark):
    outcomes = [
        {"completion": 2},
        {"termination": 3},
        {"completion": 4},
        {"completion": 4},
        {},
        {"completion": -1},
    ]
    cycles = timeline(spark, *({"signing": 0} | outcome for outcome in outcomes))
    result = speed.compute_completion_survival(
        cycles, "segment", report_date=day(10).date()
    )
    assert_same_rows(
        collect_sorted_rows(result),
        [("all", 2, 5, 1, 4 / 5), ("all", 4, 3, 2, 4 / 5 * 1 / 3)],
    )


def test_backlog_includes_days_without_events_and_is_never_negative(spark):
    cycles = timeline(
        spark,
        {"completion": -5},
        {"call_report": 3, "interest": False},
        {"call_report": 1},
    )
    counts = [(3, 1, 2), (0, 0, 2), (0, 0, 2), (0, 1, 1)]
    assert collect_sorted_rows(progress.compute_daily_backlog(cycles)) == [
        (day(offset).date(), *row) for offset, row in enumerate(counts)
    ]


def test_paths_show_skipped_and_out_of_order_milestones(spark):
    cycles = timeline(
        spark, {}, dict.fromkeys(MILESTONES, 1), *[{"delivery": 1, "signing": 2}] * 2
    )
    assert collect_sorted_rows(progress.paths(cycles)) == [
        (">".join(MILESTONES), 1, 0.25, True, 0),
        ("delivery>signing", 2, 0.5, False, 2),
        ("none", 1, 0.25, True, 0),
    ]


def test_reverting_to_earlier_terms_creates_new_project_version(spark):
    rows = [
        (1, contract, None, "current", day(offset))
        for contract, offset in ((7, 0), (7, 1), (8, 2), (None, 2), (7, 3))
    ]
    assert collect_sorted_rows(
        history.build_project_versions(
            make_df(spark, SCHEMAS["crm_project_history"], rows)
        )
    ) == [
        (1, 1, 7, None, day(0), day(2), 2),
        (1, 2, 8, None, day(2), day(3), 1),
        (1, 3, 7, None, day(3), None, 1),
    ]


def test_contract_lineage_spans_projects(spark):
    observations = [(1, 10, 0), (1, 11, 1), (2, 11, 2), (2, 12, 3), (2, 13, 3)]
    rows = [
        (project, contract, Decimal(1), "current", day(offset))
        for project, contract, offset in observations
    ]
    result = history.build_contract_lineage(
        make_df(spark, SCHEMAS["crm_project_history"], rows)
    )
    assert collect_sorted_rows(result) == [
        (10, None, 10, 0),
        (11, 10, 10, 1),
        (12, 11, 10, 2),
        (13, 11, 10, 2),
    ]
