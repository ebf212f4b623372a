"""Point-in-time reconstruction of the sources and the cycle table, for backtesting."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from waymark.concurrency import run_concurrently
from waymark.functions.times import timestamp_literal
from waymark.operators.selection import first_per_key
from waymark.operators.skew import semi_join
from waymark.plans.cycles.milestones import get_latest_status_events
from waymark.plans.cycles.publish import publish_cycle_table
from waymark.plans.cycles.rules import STATUSES_BY_EVENT_TYPE, DEFAULT_RULES, CycleRules
from waymark.sources.catalog import CRM_TABLES, SCHEMAS, Sources
from waymark.sources.scratch import materialize, scratch_scope

# Key columns of each source table tracked by the crm_changes change log.
CHANGE_LOG_KEYS = {
    "crm_macros": ["macro_id"],
    "crm_main": ["main_id"],
    "crm_proposals": ["proposal_id"],
    "crm_contracts": ["contract_id"],
    "crm_project_history": ["project_id", "created_at"],
    "crm_deliveries": ["main_id", "start_time"],
}


def publish_cycle_table_as_of(
    sources: Sources, target: str, cutoff: datetime, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Publish a snapshot of the cycle table as of a UTC cutoff to ``target/as_of_<cutoff>``.

    The table is first validated to have one row per cycle, and only overwrites a snapshot with the same cutoff.
    """
    sources.check(*CRM_TABLES, "crm_changes")
    snapshot_name = f"as_of_{cutoff:%Y%m%d_%H%M%S}" + (
        f"_{cutoff:%f}" if cutoff.microsecond else ""
    )
    with scratch_scope(sources.spark):
        return publish_cycle_table(
            get_sources_as_of(sources, cutoff), f"{target}/{snapshot_name}", rules
        )


def get_sources_as_of(
    sources: Sources, cutoff: datetime, change_logs: Sources | None = None
) -> Sources:
    """Return the CRM sources with all loads at or after ``cutoff`` rolled back, based on load time only.

    Later stages, documents and events are filtered out. Rows in other sources are reverted using their first change
    at or after the cutoff: an insert removes the row, and any other operation restores its before-image. Multiple
    cutoffs can share ``change_logs``, the result of ``get_change_logs_since`` for the earliest cutoff.
    """
    change_logs = change_logs or sources
    is_later = col("loaded_at") >= timestamp_literal(cutoff)
    sources_before_cutoff = sources.loaded_before(cutoff)
    changes_to_revert, docs = run_concurrently(
        sources.spark,
        lambda: materialize(
            _get_earliest_changes(change_logs["crm_changes"].filter(is_later))
        ),
        lambda: _restore_document_statuses(
            sources_before_cutoff["crm_docs"],
            change_logs["crm_status"].withColumn("is_later", is_later),
        ),
    )

    def restore_table(table: str) -> DataFrame:
        # Materialize each table's changes separately for an accurate size estimate, so small ones can be broadcast
        # without shuffling the table.
        restored = _revert_changes(
            table,
            sources[table],
            materialize(_get_source_changes(table, changes_to_revert)),
        )
        # Materialize the accounts, since nearly every step of the cycle table build reads them.
        return materialize(restored) if table == "crm_main" else restored

    return sources_before_cutoff.with_tables(
        crm_docs=docs, **_map_logged_sources(sources.spark, restore_table)
    )


def get_change_logs_since(sources: Sources, start: datetime) -> Sources:
    """Return the data affected by loads at or after ``start``.

    Includes the change records, the current rows for the changed keys, and all events of documents with new events.
    """
    is_later = col("loaded_at") >= timestamp_literal(start)
    spark = sources.spark
    status_events = sources["crm_status"]

    def get_changed_tables() -> dict[str, DataFrame]:
        changes = materialize(sources["crm_changes"].filter(is_later))

        def get_changed_rows(table: str) -> DataFrame:
            return materialize(
                semi_join(
                    sources[table],
                    _get_source_changes(table, changes),
                    *CHANGE_LOG_KEYS[table],
                )
            )

        return {"crm_changes": changes} | _map_logged_sources(spark, get_changed_rows)

    tables, events = run_concurrently(
        spark,
        get_changed_tables,
        lambda: materialize(
            semi_join(status_events, status_events.filter(is_later), "doc_id")
        ),
    )
    return Sources(spark, tables | {"crm_status": events})


def get_changes_between(
    change_logs: Sources, start: datetime, end: datetime | None
) -> dict[str, DataFrame]:
    """Return the rows removed (``sign`` -1) and added (1) in each tracked source from ``start`` to ``end`` (or now).

    Only keys changed in that range can differ, so ``change_logs`` can be the result of ``get_change_logs_since``
    for any time at or before ``start``.
    """
    is_later = col("loaded_at") >= timestamp_literal(end) if end else lit(False)
    changes = change_logs["crm_changes"].filter(
        col("loaded_at") >= timestamp_literal(start)
    )
    earliest_changes = materialize(_get_earliest_changes(changes, is_later))

    def compute_delta(table: str) -> DataFrame:
        changes_in_range = _get_source_changes(
            table, earliest_changes.filter(~is_later)
        )
        rows_at_end = _revert_changes(
            table,
            change_logs[table],
            _get_source_changes(table, earliest_changes.filter(is_later)),
        )
        added_rows = semi_join(
            rows_at_end, changes_in_range, *CHANGE_LOG_KEYS[table]
        ).withColumn("sign", lit(1))
        return added_rows.union(
            changes_in_range.filter("operation != 'insert'").select(
                *rows_at_end.columns, lit(-1)
            )
        )

    return _map_logged_sources(change_logs.spark, compute_delta)


def _map_logged_sources(
    spark: SparkSession, func: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    return dict(
        zip(
            CHANGE_LOG_KEYS,
            run_concurrently(
                spark, *(partial(func, table) for table in CHANGE_LOG_KEYS)
            ),
        )
    )


def _get_earliest_changes(changes: DataFrame, *extra_keys: Column) -> DataFrame:
    source = col("source")
    # Null out each column for sources that do not use it as a key, so all six are deduplicated in a single pass.
    masked_keys = [
        when(
            source.isin(
                [
                    table
                    for table, key_cols in CHANGE_LOG_KEYS.items()
                    if column in key_cols
                ]
            ),
            col(column),
        )
        for column in dict.fromkeys(
            column for key_cols in CHANGE_LOG_KEYS.values() for column in key_cols
        )
    ]
    return first_per_key(
        changes, [source, *masked_keys, *extra_keys], ["loaded_at", "change_id"]
    )


def _get_source_changes(table: str, changes: DataFrame) -> DataFrame:
    table_changes = changes.filter(col("source") == table).dropna(
        subset=CHANGE_LOG_KEYS[table]
    )
    if table == "crm_macros":
        table_changes = table_changes.withColumn("attributes", col("macro_attributes"))
    return table_changes.select("operation", *StructType.fromDDL(SCHEMAS[table]).names)


def _revert_changes(table: str, df: DataFrame, changes: DataFrame) -> DataFrame:
    key_cols = CHANGE_LOG_KEYS[table]
    columns = StructType.fromDDL(SCHEMAS[table]).names
    unchanged_rows = df.join(changes.select(key_cols), key_cols, "left_anti")
    return unchanged_rows.select(columns).union(
        changes.filter("operation != 'insert'").select(columns)
    )


def _restore_document_statuses(docs: DataFrame, events: DataFrame) -> DataFrame:
    """Reset documents with events at or after the cutoff to the status implied by their last event before it."""
    # Most post-cutoff events belong to post-cutoff documents. Excluding them keeps the lookup that is joined on
    # every read of ``docs`` small.
    affected_doc_ids = semi_join(
        docs.select("doc_id"), events.filter("is_later"), "doc_id"
    )
    affected_events = semi_join(events, affected_doc_ids, "doc_id")
    masked_events = affected_events.withColumn(
        "type", when(~col("is_later"), col("type"))
    )
    status_exprs = (
        when(col("last_event_type") == event_type, statuses[0])
        for event_type, statuses in STATUSES_BY_EVENT_TYPE.items()
    )
    restored_statuses = materialize(
        get_latest_status_events(masked_events).select(
            "doc_id", coalesce(*status_exprs, lit("draft")).alias("implied")
        )
    )
    return (
        docs.join(restored_statuses, "doc_id", "left")
        .withColumn("status", coalesce("implied", "status"))
        .drop("implied")
    )
