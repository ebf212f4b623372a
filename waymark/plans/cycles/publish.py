"""Build and publish a full snapshot of the cycle table."""

from pyspark.sql import DataFrame

from waymark.plans.cycles.model import Cycles
from waymark.plans.cycles.rules import DEFAULT_RULES, CycleRules
from waymark.sources.catalog import CRM_TABLES, Sources
from waymark.sources.scratch import scratch_scope
from waymark.sources.tables import SnapshotTable


class DuplicateCycleError(ValueError):
    """Raised when the table would contain more than one row for a sales stage."""


def publish_cycle_table(
    sources: Sources, target: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Validate the nine CRM sources, build the cycle table, and publish it as the current version at ``target``.

    The previous version stays current if the run is interrupted or the new table contains duplicate cycles.
    """
    sources.check(*CRM_TABLES)
    with scratch_scope(sources.spark):
        return SnapshotTable(sources.spark, target).replace(
            Cycles(sources, rules).table, check=_validate_unique_cycles
        )


def _validate_unique_cycles(table: DataFrame) -> None:
    if (
        duplicates := table.groupBy("sales_stage_id")
        .count()
        .filter("count > 1")
        .take(5)
    ):
        raise DuplicateCycleError(
            f"Sales stages with several rows include {[row.sales_stage_id for row in duplicates]}"
        )
