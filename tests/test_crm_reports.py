"""Test the audit, process and customer reports on three synthetic customers against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import day
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.crm_scenario import CrmBuilder
from waymark.plans.audits import queries as audits
from waymark.plans.customers import queries as customers
from waymark.plans.cycles import queries as cycles
from waymark.plans.cycles.model import Cycles
from waymark.plans.cycles.rules import CycleRules
from waymark.plans.process import queries as process
from waymark.sources.scratch import materialize

UTC = CycleRules(time_zone="UTC")
APRIL, JUNE, JULY, SEPTEMBER = (date(2021, month, 1) for month in (4, 6, 7, 9))

CRM = CrmBuilder()
CRM.loaded_at = day(1)
CRM.add(
    "macros",
    (1, '{"salesOwner": 7, "segment": "home", "channel": "web"}'),
    (2, '{"salesOwner": "8"}'),
)
CRM.add("macros", (3, '{"cut": "of'), (4, '{"salesOwner": ""}'), (5, None))
for project, contract, size, entered in [
    (1, 1, 100, -1),
    (1, 2, 150, 0),
    (2, 3, 10, 10),
]:
    CRM.add(
        "project_history", (project, contract, Decimal(size), "current", day(entered))
    )
CRM.add("proposals", ("P1", Decimal(200)), ("P2", Decimal(0)))
CRM.add("contracts", (100, "P1", 1, True))
for customer in (1, 2, 3):
    CRM.account(customer)

# Customer 1 has two leads with identical creation and signing timestamps, and four delivery stages.
CRM.lead(10, 1)
CRM.lead(11, 1)
SIGNED_TWICE_DOC = CRM.document(10, "signing", day(1), day(3), day(3), ProposalId="P1")
CRM.event(SIGNED_TWICE_DOC, 1, day(1), "submission")
CRM.document(11, "signing", day(1), ProposalId="P2")
CRM.document(10, "designAttributes", someAttributes=0.03)
CRM.document(11, "designAttributes", someAttributes="0.005")
for stage_id, created in {12: 90, 13: 91, 14: 92, 15: -0.5}.items():
    CRM.stage(stage_id, 1, day(created))
SALES_SCHEDULE = CRM.document(11, "schedule", day(2))
DELIVERY_SCHEDULE = CRM.document(12, "schedule", day(4))
UNAPPROVED = CRM.document(14, "schedule")
UNLINKED = CRM.document(15, "schedule")
MISPLACED_DOC = CRM.document(12, "signing")
CRM.document(12, "completion", day(95))
CRM.document(13, "validation", day(92))
CRM.visit(1, day(5))
CRM.visit(None, day(5))
CRM.visit(9, day(5), day(6))

# Customer 2 declines once, then signs a month later without a proposal ID.
CRM.lead(20, 2)
CRM.lead(21, 2, day(30))
CRM.document(20, "callReport", day(1), customerInterested="no")
CRM.document(21, "signing", day(30))
MALFORMED_DESIGN_DOC = CRM.document(21, "designAttributes", someAttributes="n/a")
TIED = CRM.document(21, None, day(31))
REJECTED = CRM.document(21, None, day(31))
CRM.event(TIED, None, day(31), "rejection")
CRM.event(REJECTED, None, day(32), "rejection")


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Yield a helper that runs a query on the test data and asserts that the filtered rows match the expected rows."""
    data_dir = CRM.write(tmp_path_factory.mktemp("crm"))
    shared_cycles = Cycles.in_folder(spark, data_dir, UTC)
    shared_cycles.timeline = materialize(shared_cycles.timeline)

    def assert_query_rows(
        query, expected: list[tuple], where: str = "true", **parameters
    ) -> None:
        assert_same_rows(
            collect_sorted_rows(query(spark, data_dir, **parameters).filter(where)),
            expected,
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Cycles, "in_folder", lambda *_: shared_cycles)
        yield assert_query_rows


def test_integrity_counts_nulls_orphan_rows_and_orphan_ids(report):
    expected = [
        ("crm_deliveries.main_id", 4, 1, 2, 1),
        ("crm_project_history.contract_id", 3, 0, 3, 3),
    ]
    report(
        audits.source_integrity_report,
        [*expected, ("crm_status.macro_id", 15, 2, 0, 0)],
        "null_rows + orphan_rows > 0",
    )


def test_load_delay_of_exactly_one_day_is_not_late(report):
    expected = [
        ("crm_stages", day(1).date(), 8, 1, 36.0, day(-0.5), day(92)),
        ("crm_status", day(1).date(), 15, 0, 0.0, day(1), day(95)),
    ]
    report(audits.source_freshness, expected)


def test_quarantine_allows_null_json_but_flags_empty_owner(report):
    expected = [
        ("crm_macros", 3, "invalid_json", '{"cut": "of'),
        ("crm_macros", 4, "bad_owner", '{"salesOwner": ""}'),
        ("crm_docs", MALFORMED_DESIGN_DOC, "bad_number", '{"someAttributes": "n/a"}'),
    ]
    report(audits.json_value_quarantine, expected)


def test_approval_takes_precedence_over_rejection_at_same_timestamp(report):
    expected = [
        (REJECTED, "approved", "document_rejection", day(32)),
        (UNAPPROVED, "approved", None, None),
    ]
    report(
        audits.doc_status_reconciliation,
        expected,
        f"doc_id IN {TIED, REJECTED, UNAPPROVED, SIGNED_TWICE_DOC}",
    )


def test_proposal_exceptions_exclude_valid_stage(report):
    report(
        audits.proposal_exceptions,
        [(11, True, "P2", "no_contract"), (21, True, None, "no_id")],
    )


def test_delivery_stage_audit_reports_each_outcome(report):
    expected = [
        (12, 11, "reported", 0),
        (13, 11, "superseded", 1),
        (14, 11, "no_approved_document", 0),
    ]
    report(audits.delivery_stage_audit, [*expected, (15, None, "no_earlier_lead", 0)])


def test_ninety_day_lookback_for_candidate_leads_is_inclusive(report):
    report(audits.ambiguous_delivery_links, [(12, 11, 10, 2, True)])


def test_shared_delivery_breaks_signing_tie_by_highest_cycle_id(report):
    report(audits.shared_deliveries, [(1, day(5), 2, 2, 11)])


def test_counts_milestones_recorded_in_one_or_both_stages(report):
    expected = [
        (APRIL, "schedule", 2, 0, 0, 0, 1, 2.0),
        (APRIL, "validation", 3, 0, 0, 0, 0, None),
    ]
    expected += [(APRIL, "completion", 2, 0, 1, 0, 0, None)]
    expected += [
        (JULY, milestone, 1, 0, 0, 0, 0, None)
        for milestone in ("schedule", "validation", "completion")
    ]
    report(audits.milestone_source_conflicts, expected)


def test_previous_attributes_exclude_history_at_lead_creation_time(report):
    expected = [(lead_id, 1, 1, day(-1), 1, 100, False) for lead_id in (10, 11)]
    expected += [(20, 2, 2, None, None, None, True), (21, 2, 2, day(10), 3, 10, False)]
    report(cycles.previous_attributes_per_cycle, expected, rules=UTC)


def test_migration_selects_delivery_stage_document_as_canonical(report):
    expected = [
        (DELIVERY_SCHEDULE, 12, 11, "schedule", day(4), "record", DELIVERY_SCHEDULE),
        (SALES_SCHEDULE, 11, 11, "schedule", day(2), "duplicate", DELIVERY_SCHEDULE),
        (UNAPPROVED, 14, 11, "schedule", None, "unapproved", None),
        (UNLINKED, 15, None, "schedule", None, "unlinked", None),
        (MISPLACED_DOC, 12, 11, "signing", None, "attachment", None),
        (TIED, 21, 21, None, day(31), "attachment", None),
    ]
    report(
        cycles.unified_stage_migration,
        expected,
        f"doc_type = 'schedule' OR doc_id IN {MISPLACED_DOC, TIED}",
        rules=UTC,
    )


def test_funnel_counts_milestones_independently(report):
    expected = [
        (JUNE, 3, 1, 2, 1, 2, 0, 1, 0, 1, 2 / 3, 1 / 3),
        (JULY, 1, 0, 1, 0, 0, 0, 0, 0, 0, 1.0, 0.0),
    ]
    report(process.milestone_funnel, expected)


def test_idle_days_are_reported_only_for_open_cycles(report):
    expected = [
        (10, "open", "delivery", day(5), 15),
        (11, "completed", "completion", day(95), None),
        (20, "not_interested", "call_report", day(1), None),
        (21, "open", "signing", day(30), -10),
    ]
    report(process.cycle_states, expected, report_date=day(20).date())


def test_event_log_breaks_timestamp_ties_by_process_order(report):
    expected = [
        (11, "created", day(0), "sales_stage", 1),
        (11, "signing", day(1), "sales_stage", 2),
        (11, "schedule", day(4), "delivery_stage", 3),
        (11, "delivery", day(5), "deliveries", 4),
        (11, "completion", day(95), "delivery_stage", 5),
        (21, "created", day(30), "sales_stage", 1),
        (21, "signing", day(30), "sales_stage", 2),
    ]
    report(process.cycle_event_log, expected, "sales_stage_id IN (11, 21)", rules=UTC)


def test_duplicate_approval_is_not_counted_as_resubmission(report):
    not_resubmitted = [
        ("signing", JULY, 1),
        ("callReport", JUNE, 1),
        ("schedule", JUNE, 2),
    ]
    not_resubmitted += [("validation", SEPTEMBER, 1), ("completion", SEPTEMBER, 1)]
    report(
        process.resubmission_delay,
        [
            ("signing", JUNE, 2, 1, 48.0, 48.0),
            *((*row, 0, None, None) for row in not_resubmitted),
        ],
    )


def test_review_transitions_break_timestamp_ties_by_process_order(report):
    transitions = [
        ("signing", "submission", "approval", 0.0),
        ("signing", "approval", "approval", 48.0),
        ("unknown", "rejection", "approval", 0.0),
        ("unknown", "approval", "rejection", 24.0),
    ]
    report(
        process.review_transitions,
        [
            (doc_type, f"document_{src}", f"document_{dst}", 1, 1, hours)
            for doc_type, src, dst, hours in transitions
        ],
    )


def test_needs_by_segment_includes_negatives_and_ignores_nulls(report):
    levels = [
        ("segment_channel", "home", "web"),
        ("segment", "home", "all"),
        ("channel", "all", "web"),
        ("total", "all", "all"),
    ]
    report(
        customers.needs_by_segment,
        [(2021, *level, 2, 1, 150, 75.0, 75.0) for level in levels],
    )


def test_zero_size_proposal_has_no_relative_gap(report):
    report(customers.proposal_design_gap, [(JUNE, 2, 2, 0, 0, 150, 0.5)])


def test_owner_scorecard(report):
    report(
        customers.owner_scorecard,
        [(7, 2021, 2, 2, 1, 0, 1, 150, 1.0, 1), (8, 2021, 2, 1, 0, 0, 0, None, 0.0, 2)],
    )


def test_adoption_includes_customers_without_lead_or_history(report):
    expected = [
        ("home", 2021, 1, 1, 1, 1, 1.0),
        ("unknown", 2021, 1, 1, 1, 0, 1.0),
        ("unknown", 0, 1, 0, 0, 0, 0.0),
    ]
    report(customers.product_adoption, expected)


def test_prior_signings_exclude_signing_at_cycle_creation_time(report):
    report(
        customers.repeat_cycles,
        [
            (10, 1, 1, None, None, 0),
            (11, 1, 2, 10, 0, 0),
            (20, 2, 1, None, None, 0),
            (21, 2, 2, 20, 30, 0),
        ],
    )
