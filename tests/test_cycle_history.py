"""Test the point-in-time cycle table and its change feed against a row-by-row rollback of later loads."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import Stopped, day, read_rows, stop_at_commit, write_tables
from tests.comparison import collect_sorted_rows
from tests.crm_scenario import CrmBuilder
from waymark.plans.cycles import queries
from waymark.plans.cycles.as_of import CHANGE_LOG_KEYS, publish_cycle_table_as_of
from waymark.plans.cycles.feed import publish_cycle_changes
from waymark.plans.cycles.rules import CycleRules
from waymark.sources.catalog import LOADED_TABLES, Sources

UTC = CycleRules(time_zone="UTC")
STATUS_BY_EVENT = {
    "document_submission": "submitted",
    "document_rejection": "rejected",
    "document_approval": "approved",
}


def write_tables_as_of(data_dir: str, cutoff: datetime, output_dir: Path) -> str:
    """Write the tables as of the cutoff by rolling back changes loaded at or after it, newest first."""
    tables = {
        name: [row for row in read_rows(data_dir, name) if row["loaded_at"] < cutoff]
        for name in LOADED_TABLES
    }
    statuses = {
        event["doc_id"]: "draft"
        for event in read_rows(data_dir, "crm_status")
        if event["loaded_at"] >= cutoff
    }
    events = (
        event
        for event in tables["crm_status"]
        if event["doc_id"] in statuses and event["type"] in STATUS_BY_EVENT
    )
    for event in sorted(
        events,
        key=lambda event: (
            event["created_at"],
            list(STATUS_BY_EVENT).index(event["type"]),
        ),
    ):
        statuses[event["doc_id"]] = STATUS_BY_EVENT[event["type"]]
    for doc in tables["crm_docs"]:
        doc["status"] = statuses.get(doc["doc_id"], doc["status"])

    changes = sorted(
        read_rows(data_dir, "crm_changes"),
        key=lambda row: (row["loaded_at"], row["change_id"]),
        reverse=True,
    )
    for name, key_columns in CHANGE_LOG_KEYS.items():
        rows_by_key = {}
        for row in read_rows(data_dir, name):
            rows_by_key.setdefault(tuple(map(row.get, key_columns)), []).append(row)
        for change in changes:
            key = tuple(map(change.get, key_columns))
            if (
                change["source"] == name
                and change["loaded_at"] >= cutoff
                and None not in key
            ):
                before_image = (
                    change | {"attributes": change["macro_attributes"]}
                    if name == "crm_macros"
                    else change
                )
                rows_by_key[key] = (
                    [] if change["operation"] == "insert" else [before_image]
                )
        tables[name] = [row for rows in rows_by_key.values() for row in rows]
    return write_tables(output_dir, **tables)


def test_compares_full_sources_once_per_run_and_detects_unlogged_changes_on_next_run(
    spark, tmp_path, monkeypatch
):
    crm = CrmBuilder()
    for customer_id in (1, 2):
        crm.customer_with_lead(customer_id)
    crm.add("macros", (1, '{"salesOwner": 12}'), (2, '{"salesOwner": 20}'))
    for change_id, owner, loaded_at in ((1, 10, day(10)), (2, 11, day(20))):
        change = {
            "change_id": change_id,
            "source": "crm_macros",
            "operation": "update",
            "loaded_at": loaded_at,
        }
        crm.add(
            "changes",
            change | {"macro_id": 1, "macro_attributes": f'{{"salesOwner": {owner}}}'},
        )
    files_read = []
    original_write = DataFrameWriter.parquet

    def record_inputs_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        files_read.extend(writer._df.inputFiles())
        original_write(writer, *args, **kwargs)

    def publish_feed(subdir: str) -> list[tuple]:
        sources = Sources.in_folder(spark, crm.write(tmp_path / subdir))
        feed = publish_cycle_changes(
            sources, f"{tmp_path}/target", [day(10), day(15)], UTC
        )
        return collect_sorted_rows(
            feed, "load_number", "sales_stage_id", "sales_owner_id"
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_inputs_and_write)
    assert publish_feed("before") == [(1, 1, 11), (2, 1, 12)]
    assert not [file for file in files_read if "/state/digests/" in file]

    crm.tables["crm_macros"][1] = (2, '{"salesOwner": 21}')
    assert publish_feed("after") == [(1, 1, 11), (2, 1, 12), (3, 2, 21)]
    assert [file for file in files_read if "/state/digests/" in file]
    # The incrementally maintained digests must match the full-source digests, or customer 1 would also be rebuilt.
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/target/cycles/*3-delta-*"), "sales_stage_id"
    ) == [(2,)]


def test_feed_on_catalog_tables_is_resumable_and_idempotent(spark, database, tmp_path):
    crm = CrmBuilder()
    crm.customer_with_lead(1)
    crm.document(1, "signing", day(1), ProposalId="P")
    crm.add("contracts", (7, "P", 1, False))
    crm.lead(2, customer=2)
    # On day 10 the contract was cancelled, and on day 20 the only account of customer 2 was deleted.
    contract = {
        "source": "crm_contracts",
        "contract_id": 7,
        "proposal_id": "P",
        "macro_id": 1,
        "active": True,
    }
    account = {"source": "crm_main", "main_id": 2, "macro_id": 2}
    crm.add(
        "changes",
        contract | {"change_id": 1, "operation": "update", "loaded_at": day(10)},
    )
    crm.add(
        "changes",
        account | {"change_id": 2, "operation": "delete", "loaded_at": day(20)},
    )
    sources = Sources.in_folder(spark, crm.write(tmp_path))
    sources["crm_main"].write.saveAsTable(f"{database}.accounts")
    sources, target = (
        sources.with_tables(crm_main=f"catalog:{database}.accounts"),
        f"catalog:{database}.sales",
    )

    def publish_feed() -> list[tuple]:
        feed = publish_cycle_changes(sources, target, [day(10), day(15)], UTC)
        return collect_sorted_rows(
            feed, "load_number", "sales_stage_id", "change_kind", "changed_columns"
        )

    with stop_at_commit("feed"), pytest.raises(Stopped):
        publish_feed()
    assert publish_feed() == [
        (1, 1, "updated", ["new_contract_active"]),
        (2, 2, "deleted", []),
    ]
    files_before_rerun = sorted(tmp_path.rglob("*"))
    assert len(publish_feed()) == spark.table(f"{database}.sales_feed").count() == 2
    assert sorted(tmp_path.rglob("*")) == files_before_rerun
    current_df = spark.newSession().table(f"{database}.sales_cycles")
    assert collect_sorted_rows(current_df, "sales_stage_id", "new_contract_active") == [
        (1, False)
    ]

    for cutoff in (day(10), day(30)):
        publish_cycle_table_as_of(sources, target, cutoff, UTC)
    snapshot_df = spark.table(f"{database}.sales_as_of_20210611_120000")
    assert collect_sorted_rows(
        snapshot_df, "sales_stage_id", "new_contract_active"
    ) == [(1, True), (2, False)]
    assert collect_sorted_rows(
        spark.table(f"{database}.sales_as_of_20210701_120000")
    ) == collect_sorted_rows(current_df)
