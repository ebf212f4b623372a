"""Registry of the jobs and queries that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from waymark.plans.audits.source_quality import quarantine_unreadable_json
from waymark.plans.cycles.as_of import publish_cycle_table_as_of
from waymark.plans.cycles.feed import publish_cycle_changes
from waymark.plans.cycles.migration import migrate_to_unified_stages
from waymark.plans.cycles.publish import publish_cycle_table
from waymark.plans.cycles.refresh import refresh_cycle_table
from waymark.plans.ingest.archive import update_vacancy_archive
from waymark.plans.ingest.extracts import extract_vacancies, load_extracts
from waymark.plans.ingest.inspection import validate_payloads
from waymark.plans.ingest.merging import merge_boards, upsert_vacancies
from waymark.plans.market.report import (
    publish_demand_cube,
    publish_demand_reports,
    publish_market_report,
    publish_role_regions,
)
from waymark.plans.process.publish import publish_event_log, publish_process_reports
from waymark.streaming.alerts import track_review_turnaround, track_stalled_leads
from waymark.streaming.approvals import (
    track_daily_approvals,
    track_first_approvals,
    track_stage_progress,
)
from waymark.streaming.landing import collect_responses
from waymark.streaming.projects import track_delivery_links, track_project_state
from waymark.streaming.vacancies import track_skill_demand, track_vacancies

# Each job takes Sources and a target path, maintains tables under that path, and returns the main table.
JOBS = {
    job.__name__: job
    for job in (
        publish_cycle_table,
        refresh_cycle_table,
        publish_cycle_table_as_of,
        publish_cycle_changes,
        migrate_to_unified_stages,
        publish_process_reports,
        publish_event_log,
        quarantine_unreadable_json,
        collect_responses,
        validate_payloads,
        extract_vacancies,
        load_extracts,
        update_vacancy_archive,
        merge_boards,
        upsert_vacancies,
        publish_market_report,
        publish_role_regions,
        publish_demand_reports,
        publish_demand_cube,
        track_first_approvals,
        track_stage_progress,
        track_daily_approvals,
        track_review_turnaround,
        track_stalled_leads,
        track_delivery_links,
        track_project_state,
        track_skill_demand,
        track_vacancies,
    )
}

_QUERY_PACKAGES = (
    "plans.cycles",
    "plans.audits",
    "plans.process",
    "plans.customers",
    "plans.ingest",
    "plans.market",
    "streaming",
    "models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in each ``queries`` module by name. Each takes a session and a folder of source tables."""
    modules = [
        import_module(f"waymark.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }
