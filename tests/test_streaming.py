"""Tests that streaming jobs produce the same tables regardless of arrival order or where they are interrupted."""

import json
import os
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import StructType

from tests.awkward_data import REQUEST_JSON, TERMS
from tests.builders import (
    day,
    append_source_rows,
    settings,
    stop_at_commit,
    write_tables,
)
from tests.comparison import collect_sorted_rows
from tests.crm_scenario import CrmBuilder
from waymark.functions.times import timestamp_literal
from waymark.operators.skew import SMALL_INPUT_BYTES
from waymark.plans.ingest.inspection import validate_payloads
from waymark.sources.catalog import SCHEMAS, SourceError, Sources
from waymark.streaming import alerts, approvals, landing, projects, vacancies

# Maps the name of each result's SQL definition to (job, streaming source table, last table committed per batch).
JOBS = {
    "stream_first_approvals": (approvals.track_first_approvals, "crm_status", "target"),
    "stream_stage_progress": (approvals.track_stage_progress, "crm_status", "target"),
    "stream_daily_approvals": (approvals.track_daily_approvals, "crm_status", "counts"),
    "stream_review_turnaround": (alerts.track_review_turnaround, "crm_status", "pairs"),
    "stream_stalled_leads": (
        partial(alerts.track_stalled_leads, now=datetime(2023, 1, 1)),
        "crm_status",
        "silences",
    ),
    "delivery_stage_links": (projects.track_delivery_links, "crm_stages", "links"),
    "stream_project_state": (
        projects.track_project_state,
        "crm_project_history",
        "target",
    ),
    "stream_skill_demand": (vacancies.track_skill_demand, "job_postings", "counts"),
}


def test_alert_fires_without_new_events_and_is_retracted_by_late_signing(
    spark, tmp_path
):
    crm = CrmBuilder()
    crm.customer_with_lead(1)
    signing_doc_id = crm.document(1, "signing")
    crm.event(signing_doc_id, 1, day(1), "submission")
    data_dir = crm.write(tmp_path)

    def get_alerts_at(now: datetime) -> list[tuple]:
        return collect_sorted_rows(
            alerts.track_stalled_leads(
                Sources.in_folder(spark, data_dir), f"{data_dir}/target", now
            )
        )

    assert get_alerts_at(day(15)) == []
    assert get_alerts_at(day(16)) == [(1, day(1), None)]
    append_source_rows(
        data_dir,
        "crm_status",
        [(signing_doc_id, None, "document_approval", day(0), day(16))],
    )
    assert get_alerts_at(day(17)) == []


def test_late_and_duplicate_pages_update_snapshot_for_their_fetch_date(spark, tmp_path):
    def make_payload(payload_id: int, fetched_at: datetime, *jobs: tuple) -> tuple:
        records = [{"id": job_id, "title": title} for job_id, title in jobs]
        return payload_id, "global_board", fetched_at, json.dumps({"jobs": records})

    def run() -> list[tuple]:
        sources = Sources.in_folder(spark, data_dir, files_per_batch=1)
        return collect_sorted_rows(
            vacancies.track_vacancies(sources, f"{data_dir}/target")
        )

    monday, tuesday = day(0).date(), day(1).date()
    regional_payload = (
        2,
        "regional_board",
        day(1),
        json.dumps({"results": [{"ref": "1", "headline": "Chef"}]}),
    )
    global_payload = make_payload(1, day(1), (1, "Data Analyst"), (2, "Data Analyst"))
    data_dir = write_tables(
        tmp_path, job_terms=TERMS, job_payloads=[global_payload, regional_payload]
    )
    assert run() == [
        (tuesday, "global_board", "Data Analyst", 2, 2),
        (tuesday, "regional_board", "Other", 1, 1),
    ]

    late_payloads = [
        make_payload(3, day(0), (1, "Chef"), ("bad", "Chef")),
        make_payload(4, day(0.9), (2, "DBA"), (3, "Data Analyst")),
    ]
    append_source_rows(data_dir, "job_payloads", late_payloads)
    for committed in (False, True):
        with stop_at_commit("snapshots", committed=committed), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            run()
    assert run() == [
        (monday, "global_board", "Other", 1, 1),
        (tuesday, "global_board", "Data Analyst", 3, 2),
        (tuesday, "regional_board", "Other", 1, 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/target/rejected/0*"), "payload_id", "problem"
    ) == [(3, "bad_id")]


def test_responses_are_ingested_exactly_once_even_if_late_or_empty(spark, tmp_path):
    def write_and_ingest(source: str, fetched_at: datetime, body: str):
        file = tmp_path / "responses" / source / "page [1].json"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(body, encoding="utf-8")
        os.utime(file, (0, fetched_at.replace(tzinfo=UTC).timestamp()))
        return landing.collect_responses(
            Sources(spark, {}), f"{tmp_path}/payloads", f"{tmp_path}/responses"
        )

    recent = ("global_board", day(100), '{\n "jobs": ["é"]\n}')
    refetched = ("global_board", day(101), "{}")
    late = ("regional_board", day(0), "<html>")
    empty = ("third_board", day(1), "")
    for response in (recent, refetched, late, empty):
        write_and_ingest(*response)
    assert collect_sorted_rows(
        write_and_ingest(*empty), "source", "fetched_at", "body"
    ) == [recent, refetched, late, empty]
    validation_df = validate_payloads(
        Sources(spark, {"job_payloads": f"{tmp_path}/payloads"}), f"{tmp_path}/verdicts"
    )
    assert collect_sorted_rows(
        validation_df.filter("source = 'third_board'"), "verdict"
    ) == [("empty",)]


def append_unrelated_history(spark, data_dir: str, num_customers: int) -> None:
    """Append a lead, a delivery stage, two documents, two events and a vacancy for each unrelated customer."""
    customers = spark.range(1000, 1000 + num_customers, numPartitions=1).withColumn(
        "at", timestamp_literal(day(-50))
    )
    exprs_by_table = {
        "crm_main": ["id", "id", "id", "id"],
        "crm_stages": [
            "2 * id + step",
            "id",
            "if(step = 0, 'postSales', 'deliveryStage')",
            "at",
            "at",
        ],
        "crm_docs": [
            "2 * id + step",
            "2 * id",
            "if(step = 0, 'documentation', 'schedule')",
            "''",
            "''",
            repr(REQUEST_JSON),
            "at",
        ],
        "crm_status": [
            "2 * id + 1",
            "id",
            "if(step = 0, 'document_submission', 'document_approval')",
            "at",
            "at",
        ],
        "job_payloads": [
            "id",
            "'global_board'",
            "at",
            "to_json(named_struct('jobs', array(struct(id))))",
        ],
    }
    for name, exprs in exprs_by_table.items():
        df = customers.withColumn(
            "step",
            explode(lit([0] if name in ("crm_main", "job_payloads") else [0, 1])),
        )
        writer = (
            df.selectExpr(*exprs).toDF(*StructType.fromDDL(SCHEMAS[name]).names).write
        )
        writer.parquet(f"{data_dir}/{name}.parquet", mode="append")


def count_input_rows(spark, action: Callable[[], None]) -> int:
    """Run ``action`` and return the number of rows its Spark stages read from files."""
    context = spark.sparkContext._jsc.sc()

    def get_latest_stage_id() -> int:
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    first_stage_id = get_latest_stage_id()
    action()
    # Spark evicts skipped stages from the status store first. They read no input, so they are safe to ignore.
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, get_latest_stage_id()),
    )
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize(
    "job",
    [
        approvals.track_first_approvals,
        approvals.track_stage_progress,
        alerts.track_review_turnaround,
        JOBS["stream_stalled_leads"][0],
        projects.track_delivery_links,
        vacancies.track_vacancies,
    ],
)
def test_small_batch_does_not_scan_unrelated_history(spark, tmp_path, job):
    num_customers, crm = 5000, CrmBuilder()
    crm.customer_with_lead(1)
    crm.stage(2, 1, day(1))
    crm.event(crm.document(1, "schedule", day(3)), 1, day(2), "submission")
    crm.tables["job_payloads"].append(
        (1, "global_board", day(0), '{"jobs": [{"id": 1}]}')
    )

    def run() -> None:
        job(Sources.in_folder(spark, str(tmp_path)), f"{tmp_path}/target")

    append_unrelated_history(
        spark, write_tables(tmp_path, job_terms=TERMS), num_customers
    )
    run()
    crm.write(tmp_path)
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "20k", SMALL_INPUT_BYTES: "20000"},
    ):
        # Allow extra reads for stalled leads: all unrelated customers are stalled, and alerts are republished in full.
        assert count_input_rows(spark, run) < 500 + num_customers * (
            job is JOBS["stream_stalled_leads"][0]
        )


def test_job_rejects_static_table_with_missing_column(spark, awkward_dir, tmp_path):
    sources = Sources.in_folder(spark, awkward_dir)
    with pytest.raises(SourceError, match="crm_docs.doc_type is missing"):
        approvals.track_daily_approvals(
            sources.with_tables(crm_docs=sources["crm_status"]), str(tmp_path)
        )
    assert not any(tmp_path.iterdir())
