"""Publish the process reports. The timeline is expensive to compute, so it is built once and reused."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from waymark.plans.cycles.model import TIMELINE_TABLES, Cycles
from waymark.plans.cycles.rules import DEFAULT_RULES, CycleRules
from waymark.plans.cycles.timeline import TIMELINE_COLUMNS
from waymark.plans.process import progress, speed
from waymark.sources.catalog import Sources
from waymark.sources.scratch import scratch_scope
from waymark.sources.tables import SnapshotTable


def publish_process_reports(
    sources: Sources,
    target: str,
    report_date: date,
    target_days: Mapping[str, int] = speed.DEFAULT_TARGET_DAYS,
    rules: CycleRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the timeline to ``target/timeline``, and the reports derived solely from it to ``target/<name>``."""
    sources.check(*TIMELINE_TABLES)
    spark = sources.spark
    with scratch_scope(spark):
        snapshot = Cycles(sources, rules).timeline.select(*TIMELINE_COLUMNS)
        timeline = SnapshotTable(spark, f"{target}/timeline").replace(snapshot)
    reports = {
        "durations": speed.compute_step_durations(timeline),
        "compliance": speed.compute_sla_compliance(timeline, target_days, report_date),
        "funnel": progress.funnel(timeline),
        "states": progress.build_work_list(timeline, report_date),
        "backlog": progress.compute_daily_backlog(timeline),
        "paths": progress.paths(timeline),
    }
    for name, report in reports.items():
        SnapshotTable(spark, f"{target}/{name}").replace(report)
    return timeline


def publish_event_log(
    sources: Sources, target: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Publish a combined log of the sales and delivery events of every cycle."""
    sources.check(*TIMELINE_TABLES)
    with scratch_scope(sources.spark):
        return SnapshotTable(sources.spark, target).replace(
            progress.build_event_log(Cycles(sources, rules).timeline)
        )
