"""Tests for the command-line interface."""

import json

import pytest

from tests.builders import day, append_source_rows
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.crm_scenario import CrmBuilder
from waymark import cli
from waymark.plans.process.speed import DEFAULT_TARGET_DAYS
from waymark.registry import JOBS, discover_queries
from waymark.sources.tables import SnapshotTable
from waymark.sql_definitions import get_sql_definition


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_lists_all_jobs_and_queries_with_descriptions(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[1] for line in lines[0::2]] == [*JOBS, *discover_queries()]
    assert all(line.endswith(".") for line in lines[1::2])


def test_cycle_table_job_accepts_sources_time_zone_link_template_and_target(
    spark, tmp_path
):
    crm = CrmBuilder()
    crm.lead(7, customer=1)
    append_source_rows(tmp_path / "elsewhere", "crm_main", [(5, 1)])
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps(
            {
                "time_zone": "Asia/Dhaka",
                "link_template": "https://crm.example/{main_id}",
            }
        )
    )
    cli.main(
        [
            *(
                "job",
                "publish_cycle_table",
                "--data",
                crm.write(tmp_path),
                "--target",
                f"{tmp_path}/out",
            ),
            *(
                "--source",
                f"crm_main={tmp_path}/elsewhere/crm_main.parquet",
                "--set",
                f"rules=@{rules_path}",
            ),
        ]
    )
    published_df = SnapshotTable(spark, f"{tmp_path}/out").read()
    assert collect_sorted_rows(published_df, "crm_url", "sales_creation_date") == [
        ("https://crm.example/5", day(0.25))
    ]


def test_demand_reports_share_classification_and_are_published_to_catalog(
    spark, awkward_dir, database
):
    cli.main(
        [
            "job",
            "publish_demand_reports",
            "--data",
            awkward_dir,
            "--target",
            f"catalog:{database}.jobs",
        ]
    )
    reports = {
        table.name.removeprefix("jobs_") for table in spark.catalog.listTables(database)
    } - {"vacancies"}
    assert len(reports) == 8
    for report in reports:
        assert_matches_sql(
            spark.table(f"{database}.jobs_{report}"),
            get_sql_definition(report),
            awkward_dir,
        )


def test_streaming_job_reads_and_writes_catalog_tables(spark, awkward_dir, database):
    spark.read.parquet(f"{awkward_dir}/crm_project_history.parquet").write.saveAsTable(
        f"{database}.history"
    )
    source = f"crm_project_history=catalog:{database}.history"
    cli.main(
        [
            "job",
            "track_project_state",
            "--source",
            source,
            "--target",
            f"catalog:{database}.projects",
        ]
    )
    assert_matches_sql(
        spark.table(f"{database}.projects"),
        get_sql_definition("stream_project_state"),
        awkward_dir,
    )


def test_query_applies_parameters_and_publishes_csv(
    spark, sample_dir, tmp_path, capsys
):
    query_args = ["query", "top_skills_by_role_region", "--data", sample_dir]
    cli.main([*query_args, "--set", "top=2", "--csv", "--target", str(tmp_path)])
    published_df = spark.read.csv(capsys.readouterr().out.strip(), header=True)
    assert collect_sorted_rows(published_df.select("skill_rank").distinct()) == [
        ("1",),
        ("2",),
    ]


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (
            ["query", "skill_bundles", "--data", "x", "--set", "share=1"],
            "takes min_vacancies, min_share",
        ),
        (
            ["query", "cycle_states", "--data", "x", "--set", "report_date=soon"],
            "cannot read report_date",
        ),
        (["job", "track_stalled_leads", "--target", "x"], "needs --set now="),
        (
            ["job", "merge_boards", "--target", "x"],
            "No location was given for job_payloads",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err
