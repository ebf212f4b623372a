"""Business rule tests for the cycle table, using one synthetic customer per rule."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.builders import day, append_source_rows
from tests.comparison import collect_sorted_rows
from tests.crm_scenario import CrmBuilder
from waymark.plans.customers.queries import owner_scorecard
from waymark.plans.cycles import queries
from waymark.plans.cycles.model import Cycles
from waymark.plans.cycles.publish import DuplicateCycleError, publish_cycle_table
from waymark.plans.cycles.rules import CycleRules
from waymark.sources.catalog import Sources
from waymark.sources.tables import SnapshotTable

RULES = CycleRules(
    time_zone="UTC", link_template="https://crm.example/{project_id}/{sales_stage_id}"
)
CASES = []


def rule(case):
    """Register a test case that adds records for lead ``n`` (created on day 0) and returns the expected values."""
    CASES.append(case)
    return case


@rule
def a_new_lead_appears_with_defaults(crm, n):
    return {
        "crm_url": f"https://crm.example/{n}/{n}",
        "delivery_stage_id": None,
        "new_signing_date": None,
        "new_has_interest": True,
        "new_contract_active": False,
        "termination_requested": False,
    }


@rule
def a_milestone_is_reached_at_its_first_approval(crm, n):
    crm.document(n, "signing", day(5), day(3))
    crm.document(n, "callReport")
    return {
        "new_signing_date": day(3),
        "new_creport_date": None,
        "new_creport_current_status": None,
    }


@rule
def the_delivery_stage_outranks_the_sales_stage(crm, n):
    crm.document(n, "schedule", day(1))
    crm.document(n, "validation", day(2))
    crm.stage(n + 1, n, day(1))
    crm.document(n + 1, "schedule", day(9))
    return {
        "delivery_stage_id": n + 1,
        "new_schedule_date": day(9),
        "new_validation_date": day(2),
    }


@rule
def the_earliest_delivery_stage_with_an_approval_is_shown(crm, n):
    for offset in (1, 2, 3):
        crm.stage(n + offset, n, day(offset))
    crm.document(n + 1, "schedule")
    crm.document(n + 2, "custom", day(4), name="Termination")
    crm.document(n + 3, "completion", day(5))
    return {
        "delivery_stage_id": n + 2,
        "new_completion_date": None,
        "termination_requested": True,
    }


@rule
def a_delivery_stage_belongs_to_the_latest_strictly_earlier_lead(crm, n):
    crm.lead(n + 1, n, day(-1))
    crm.lead(n + 2, n, day(1))
    crm.stage(n + 3, n, day(1))
    crm.document(n + 3, "schedule", day(2))
    return {"delivery_stage_id": n + 3}


@rule
def the_delivery_lies_strictly_between_signing_and_validation(crm, n):
    crm.document(n, "signing", day(1))
    crm.document(n, "validation", day(5))
    crm.visit(n, day(1), day(5))
    crm.visit(n, day(3), services="fieldXprojectXinstall")
    return {"new_delivery_date": None}


@rule
def without_validation_the_first_visit_to_any_account_counts(crm, n):
    crm.account(n, main_id=n + 1, project=n + 1)
    crm.document(n, "signing", day(1))
    crm.visit(n, day(400))
    crm.visit(n + 1, day(300))
    return {"new_delivery_date": day(300).date(), "main_id": n + 1, "project_id": n + 1}


@rule
def without_signing_no_visit_counts(crm, n):
    crm.visit(n, day(3))
    return {"new_delivery_date": None}


@rule
def only_an_approved_exact_no_is_a_refusal(crm, n):
    crm.document(n, "callReport", customerInterested="no")
    crm.document(n, "callReport", day(1), customerInterested="No")
    return {"new_has_interest": True, "new_not_interested_date": None}


@rule
def a_refusal_hides_other_documents(crm, n):
    crm.document(n, "callReport", day(1), customerInterested="no")
    crm.document(n, "signing", day(2))
    return {
        "new_has_interest": False,
        "new_not_interested_date": day(1),
        "new_signing_date": None,
    }


@rule
def a_delivery_outweighs_a_refusal(crm, n):
    a_refusal_hides_other_documents(crm, n)
    crm.visit(n, day(3))
    return {
        "new_has_interest": True,
        "new_creport_date": None,
        "new_signing_date": day(2),
    }


@rule
def a_proposal_leads_to_the_customers_first_contract(crm, n):
    crm.document(n, "signing", day(1), ProposalId=f" P{n} ")
    crm.add(
        "contracts",
        (n, f"P{n}", n + 1, True),
        (n + 1, f"P{n}", n, None),
        (n + 2, f"P{n}", n, True),
    )
    return {
        "new_proposal_id": f"P{n}",
        "new_contract_id": n + 1,
        "new_contract_active": False,
    }


@rule
def two_proposals_give_the_smaller_size_and_no_contract(crm, n):
    crm.document(n, "signing", day(1), ProposalId=f"B{n}")
    crm.document(n, "signing", day(2), ProposalId=f"A{n}")
    crm.add("proposals", (f"A{n}", Decimal(9)), (f"B{n}", Decimal(4)))
    crm.add("contracts", (n, f"A{n}", n, True))
    return {
        "new_proposal_id": f"A{n}, B{n}",
        "new_proposal_attributes": 4,
        "new_contract_id": None,
    }


@rule
def a_second_request_repeats_the_proposal_id(crm, n):
    crm.document(n, "documentation", type="newProduct")
    crm.document(n, "signing", day(1), ProposalId="P")
    return {"new_proposal_id": "P, P"}


@rule
def needs_are_the_smallest_design_minus_the_previous_size(crm, n):
    for size in (0.2, "0.1000005", "n/a"):
        crm.document(n, "designAttributes", someAttributes=size)
    crm.add(
        "project_history",
        *((n, n + age, Decimal(100 * age), "current", day(-age)) for age in (0, 1, 2)),
    )
    crm.add("macros", (n, '{"salesOwner": " 42 "}'))
    return {
        "previous_contract_id": n + 1,
        "incremental_needs": Decimal("900.01"),
        "sales_owner_id": 42,
    }


@rule
def the_previous_size_follows_the_projects_newest_lead(crm, n):
    crm.lead(n + 1, n, day(10))
    crm.add(
        "project_history",
        (n, 1, Decimal(1), "current", day(-1)),
        (n, 2, Decimal(2), "current", day(5)),
    )
    return {"original_attributes": 2}


@rule
def a_request_counts_however_long_its_notes(crm, n):
    crm.document(n, "documentation", notes="x" * 21_000_000, type="newProduct")
    crm.document(n, "signing", day(1), ProposalId="P")
    return {"new_proposal_id": "P, P"}


def add_case(crm: CrmBuilder, case) -> tuple[int, dict]:
    lead_id = 100 * (CASES.index(case) + 1)
    crm.customer_with_lead(lead_id)
    return lead_id, case(crm, lead_id)


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    crm = CrmBuilder()
    for case in CASES:
        add_case(crm, case)
    rows = queries.cycle_table(
        spark, crm.write(tmp_path_factory.mktemp("cases")), RULES
    ).collect()
    return {row.sales_stage_id: row for row in rows}


@pytest.mark.parametrize("case", CASES)
def test_cycle_rule(table, case):
    lead_id, expected = add_case(CrmBuilder(), case)
    assert {column: table[lead_id][column] for column in expected} == expected


def test_first_approval_uses_earliest_local_time(spark, tmp_path):
    crm = CrmBuilder()
    crm.customer_with_lead(1)
    doc_id = crm.document(
        1, "signing", datetime(2022, 10, 30, 6, 30), datetime(2022, 10, 30, 7, 10)
    )
    assert collect_sorted_rows(queries.first_approvals(spark, crm.write(tmp_path))) == [
        (doc_id, datetime(2022, 10, 30, 1, 10))
    ]


def test_cycle_table_detects_all_hot_keys_in_two_jobs(
    spark, awkward_dir, splitting, monkeypatch
):
    calls, dataframe_cls = [], type(spark.range(0))
    original_grouping_sets = dataframe_cls.groupingSets
    monkeypatch.setattr(
        dataframe_cls,
        "groupingSets",
        lambda *args: calls.append(1) or original_grouping_sets(*args),
    )
    assert Cycles.in_folder(spark, awkward_dir).table.columns
    assert len(calls) == 2


def test_scorecard_does_not_materialize_unmatchable_proposal_list(spark, tmp_path):
    crm = CrmBuilder()
    crm.customer_with_lead(1)
    crm.add("macros", (1, '{"salesOwner": 7}'))
    crm.add("contracts", (1, "P1", 1, True))
    # If materialized, the proposal list would have 20 billion entries and could not match any contract.
    for i in range(2, 201):
        crm.account(1, main_id=i)
    for i in range(10_000):
        crm.document(1, "documentation", type="newProduct")
        crm.document(1, "signing", day(1), ProposalId=f"P{i}")
    assert collect_sorted_rows(
        owner_scorecard(spark, crm.write(tmp_path)), "signed", "active_contracts"
    ) == [(1, 0)]


def test_only_lead_documents_have_proposal_ids(spark, awkward_dir):
    cycles = Cycles.in_folder(spark, awkward_dir)
    proposal_stages = collect_sorted_rows(
        cycles.documents.filter("proposal_id IS NOT NULL"), "stage_id"
    )
    assert proposal_stages and set(proposal_stages) <= set(
        collect_sorted_rows(cycles.leads, "sales_stage_id")
    )


def test_publish_rejects_duplicate_cycles_and_keeps_previous_snapshot(spark, tmp_path):
    crm = CrmBuilder()
    crm.customer_with_lead(1)
    source_dir = crm.write(tmp_path)
    target = str(tmp_path / "target")
    published_rows = collect_sorted_rows(
        publish_cycle_table(Sources.in_folder(spark, source_dir), target)
    )
    append_source_rows(
        source_dir, "crm_macros", [(1, '{"salesOwner": 1}'), (1, '{"salesOwner": 2}')]
    )
    with pytest.raises(DuplicateCycleError):
        publish_cycle_table(Sources.in_folder(spark, source_dir), target)
    assert collect_sorted_rows(SnapshotTable(spark, target).read()) == published_rows


def test_event_log_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, either_strategy, capsys
):
    queries.first_approvals(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(type,document_approval)" in plan
    assert "loaded_at" not in plan
