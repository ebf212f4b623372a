"""Change data feed of the cycles inserted, updated or deleted by each load, stored alongside the cycle table."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, struct, when

from waymark.concurrency import run_concurrently
from waymark.plans.cycles.as_of import (
    get_changes_between,
    get_sources_as_of,
    get_change_logs_since,
)
from waymark.plans.cycles.model import CYCLE_SCHEMA
from waymark.plans.cycles.refresh import CycleStore
from waymark.plans.cycles.rules import DEFAULT_RULES, CycleRules
from waymark.sources.catalog import CRM_TABLES, Sources
from waymark.sources.scratch import scratch_scope
from waymark.sources.tables import AppendLog, KeyedTable

FEED_SCHEMA = f"load_number int, change_kind string, changed_columns array<string>, {CYCLE_SCHEMA}"


def publish_cycle_changes(
    sources: Sources,
    target: str,
    cutoffs: Sequence[datetime] = (),
    rules: CycleRules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh ``target/cycles`` to each UTC cutoff and then to the present, appending the changes to ``target/feed``.

    The first version is a full build and emits no changes. Each later one is an incremental load, numbered from one,
    that rebuilds only the customers it can affect. Cutoffs at or before the table's watermark are skipped, so a run
    can be repeated or resumed after an interruption. If the target is in the catalog, other jobs can read both tables
    by name. Returns the feed.
    """
    if cutoffs:
        sources.check(*CRM_TABLES, "crm_changes")
    stored = CycleStore(sources.spark, target, rules)
    feed = AppendLog(sources.spark, f"{target}/feed", FEED_SCHEMA)
    watermark = stored.loaded_before() or datetime.min
    pending_cutoffs = sorted({cutoff for cutoff in cutoffs if cutoff > watermark})
    with scratch_scope(sources.spark):
        logs = (
            get_change_logs_since(sources, pending_cutoffs[0])
            if pending_cutoffs
            else sources
        )
        for start, end in pairwise([None, *pending_cutoffs, None]):
            # Committed versions are immutable, so their changes can be appended while the next version is built.
            run_concurrently(
                sources.spark,
                partial(_append_changes, feed, stored.cycles, stored.load_numbers()),
                partial(_apply_load, stored, sources, logs, start, end),
            )
    _append_changes(feed, stored.cycles, stored.load_numbers())
    feed.update_view()
    return feed.read()


def _apply_load(
    stored: CycleStore,
    sources: Sources,
    logs: Sources,
    start: datetime | None,
    end: datetime | None,
) -> None:
    """Apply one load. The first load of a run has no ``start`` and compares all sources to catch unlogged changes."""
    with scratch_scope(sources.spark):
        snapshot, changes = run_concurrently(
            sources.spark,
            lambda: get_sources_as_of(sources, end, logs) if end else sources,
            lambda: get_changes_between(logs, start, end) if start else None,
        )
        stored.refresh(snapshot, end, edits=changes)


def _append_changes(
    feed: AppendLog, cycles: KeyedTable, versions: Sequence[int]
) -> None:
    """Append the changes between consecutive ``versions`` (commit numbers) that are not yet in the feed."""
    last_load_number = feed.last_number() or 0
    for load_number, (older, newer) in enumerate(
        pairwise(versions[last_load_number:]), start=last_load_number + 1
    ):
        with scratch_scope(feed.spark):
            commits = range(older + 1, newer + 1)
            changes = diff_cycle_versions(
                cycles.seek(cycles.keys_written(commits), older),
                cycles.rows_written(commits),
            )
            feed.append(
                changes.select(lit(load_number).alias("load_number"), "*"), load_number
            )


def diff_cycle_versions(old_cycles: DataFrame, new_cycles: DataFrame) -> DataFrame:
    """Return the cycles that differ between two versions, with ``change_kind`` and sorted ``changed_columns``.

    Deletes carry the old values; inserts and updates carry the new ones. ``crm_url`` is excluded from the comparison.
    """
    before = old_cycles.select("sales_stage_id", struct("*").alias("old"))
    after = new_cycles.select("sales_stage_id", struct("*").alias("new"))
    old, new = col("old"), col("new")
    compared_cols = sorted(set(new_cycles.columns) - {"crm_url"})
    changed_cols = array_compact(
        array(*(when(~old[name].eqNullSafe(new[name]), name) for name in compared_cols))
    )
    diff = before.join(after, "sales_stage_id", "full").select(
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
        .alias("change_kind"),
        when(old.isNull() | new.isNull(), array())
        .otherwise(changed_cols)
        .alias("changed_columns"),
        coalesce(new, old).alias("cycle"),
    )
    changes = diff.filter("change_kind != 'updated' OR size(changed_columns) > 0")
    return changes.select("change_kind", "changed_columns", "cycle.*")
