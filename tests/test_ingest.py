"""Tests for ingestion job outputs and quarantined records. All payloads, including malformed ones, are synthetic."""

import csv
import json
from datetime import date, datetime
from itertools import permutations
from pathlib import Path

import pytest

from tests.awkward_data import TERMS
from tests.builders import (
    Stopped,
    day,
    make_df,
    append_source_rows,
    stop_at_commit,
    write_tables,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from waymark.plans.ingest.archive import update_vacancy_archive
from waymark.plans.ingest.extracts import extract_vacancies, load_extracts
from waymark.plans.ingest.inspection import validate_payloads
from waymark.plans.ingest.merging import VacancyStore, merge_boards
from waymark.plans.market.report import publish_market_report
from waymark.sources.boards import Board
from waymark.sources.catalog import SCHEMAS, Sources
from waymark.sources.csv_files import write_csv
from waymark.sources.tables import SnapshotTable

POSTING_HEADER = "job_id,fetched_at,url,title,company,tags,job_type,work_mode,published_at,location,salary,description"


def page(payload_id: int, *jobs, fetched=day(0)) -> tuple:
    return payload_id, "global_board", fetched, json.dumps({"jobs": jobs})


def make_sources(spark, source_dir, *payloads) -> Sources:
    return Sources.in_folder(
        spark, write_tables(source_dir, job_payloads=payloads, job_terms=TERMS)
    )


def read_snapshot_rows(spark, table_dir, *columns) -> list[tuple]:
    return collect_sorted_rows(SnapshotTable(spark, str(table_dir)).read(), *columns)


def read_csv_rows(spark, table_dir) -> list[list[str]]:
    (csv_path,) = Path(SnapshotTable(spark, str(table_dir)).location()).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_failed_fetches_are_quarantined_with_their_body(spark, tmp_path):
    bodies = {1: None, 2: "<html>", 3: '{"error": "later"}'}
    failed_payloads = (
        (payload_id, "global_board", day(0), body)
        for payload_id, body in bodies.items()
    )
    sources = make_sources(spark, tmp_path, *failed_payloads, page(4))
    validate_payloads(sources, f"{tmp_path}/out")
    assert read_snapshot_rows(
        spark, tmp_path / "out/rejected", "payload_id", "verdict", "body"
    ) == [
        (1, "empty", None),
        (2, "not_object", bodies[2]),
        (3, "no_job_list", bodies[3]),
    ]


def test_extract_infers_columns_and_overwrites_previous_extract(spark, tmp_path):
    target = tmp_path / "out"
    extract_vacancies(
        make_sources(spark, tmp_path / "old", page(1, {"id": 9, "old": "x"})),
        str(target),
    )
    jobs = [
        {"id": 1, "perks": {"days": 2}, "tags": ["a"], "Title": "T"},
        {"id": "2", "a.`b": True, "title": "t", "": "e"},
    ]
    sources = make_sources(
        spark, tmp_path / "new", page(1, *jobs), (2, "global_board", day(0), "[]")
    )
    result_df = extract_vacancies(sources, str(target), dated=False)

    assert read_csv_rows(spark, target / "extract") == [
        ["id", "title", "tags", "", "Title_2", "a.`b", "perks"],
        ["1", "", '["a"]', "", "T", "", '{"days":2}'],
        ["2", "t", "", "e", "", "true", ""],
    ]
    assert collect_sorted_rows(result_df, "id", "title", "tags", "url") == [
        ("1", None, ["a"], None),
        ("2", "t", None, None),
    ]
    assert read_snapshot_rows(spark, target / "rejected", "payload_id", "problem") == [
        (2, "not_object")
    ]


def test_extract_preserves_numbers_verbatim(spark, tmp_path):
    long_id = "1234567890" * 4 + "123"
    job = f'{{"id": {long_id}, "title": "1.50, \\"2.50]", "url": -0, "salary": 5e4, "company": [1.50]}}'
    body = f'{{"jobs": [{job}, 2.50]}}'
    result_df = extract_vacancies(
        make_sources(spark, tmp_path, (1, "global_board", day(0), body)),
        f"{tmp_path}/out",
    )
    assert collect_sorted_rows(
        result_df, "id", "title", "url", "salary", "company"
    ) == [(long_id, '1.50, "2.50]', "-0", "5e4", "[1.50]")]
    assert read_snapshot_rows(spark, tmp_path / "out/rejected", "raw_text") == [
        ("2.50",)
    ]


def test_extract_supports_very_wide_records(spark, tmp_path):
    job = {"id": 1, "title": "wide"} | {f"key{i:05}": i for i in range(20_500)}
    result_df = extract_vacancies(
        make_sources(spark, tmp_path, page(1, job)), f"{tmp_path}/out", dated=False
    )
    assert collect_sorted_rows(result_df, "id", "title") == [("1", "wide")]
    assert read_csv_rows(spark, tmp_path / "out/extract") == [
        list(job),
        list(map(str, job.values())),
    ]


def test_extract_output_can_be_loaded(spark, tmp_path):
    job = {
        "id": "7",
        "tags": "no list",
        "published_at": "2024-10-01T12:00+02:00",
        "fetched_at": "theirs",
        "job_id": 8,
    }
    sources = make_sources(spark, tmp_path, page(1, job))
    extract_vacancies(sources, f"{tmp_path}/out")
    loaded_df = load_extracts(
        sources,
        f"{tmp_path}/table",
        SnapshotTable(spark, f"{tmp_path}/out/extract").location(),
    )
    assert collect_sorted_rows(
        loaded_df, "job_id", "fetched_at", "tags", "published_at"
    ) == [(7, day(0), None, datetime(2024, 10, 1, 10))]


def test_archive_handles_late_data_and_schema_drift_and_quarantines_unrecognized_files(
    spark, tmp_path
):
    history = [
        {"job_id": 1, "fetched_at": day(0), "title": "COBOL"},
        {"job_id": 2, "fetched_at": day(0), "title": "SQL"},
    ]
    source_dir = write_tables(
        tmp_path,
        job_postings=history,
        job_terms=TERMS,
        job_payloads=[page(5, {"id": 1, "title": "Java"})],
    )
    extracts_dir = tmp_path / "extracts"

    def run_update() -> list[tuple]:
        demand_df = update_vacancy_archive(
            Sources.in_folder(spark, source_dir), f"{tmp_path}/out", str(extracts_dir)
        )
        return collect_sorted_rows(demand_df, "skill", "vacancies")

    assert run_update() == [("Java", 1), ("SQL", 1)]
    (extracts_dir / "again.csv").write_bytes(
        next(extracts_dir.glob("*/*.csv")).read_bytes()
    )
    (extracts_dir / "foreign [1].csv").write_text("name,price\nchair,3\n")
    append_source_rows(
        source_dir,
        "job_payloads",
        [
            page(
                4,
                {"id": 1, "title": "C#"},
                {"id": 3, "tags": ["sql"], "perks": 1},
                {"id": "x"},
            )
        ],
    )
    with stop_at_commit("loaded_files"), pytest.raises(Stopped):
        run_update()
    assert run_update() == [("Java", 1), ("SQL", 2)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/rejected_pages/0*"), "payload_id", "problem"
    ) == [(4, "bad_id")]
    ((file_path, reason),) = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/rejected_lines/0*"), "file", "problem"
    )
    assert (Path(file_path).name, reason) == ("foreign [1].csv", "foreign_header")


def test_postings_round_trip_through_csv_extracts(spark, awkward_dir, tmp_path):
    sources = Sources.in_folder(spark, awkward_dir)
    write_csv(sources["job_postings"], f"{tmp_path}/extracts")
    loaded_df = load_extracts(sources, f"{tmp_path}/out", f"{tmp_path}/extracts")
    postings = sources["job_postings"].distinct().collect()
    expected = [
        tuple(None if value == "" else value for value in row) for row in postings
    ]
    assert_same_rows(collect_sorted_rows(loaded_df.drop("fetch_date")), expected)
    assert read_snapshot_rows(spark, tmp_path / "out/rejected") == []


def test_reload_overwrites_only_matching_date_partition_and_quarantines_invalid_rows(
    spark, tmp_path
):
    def load_csv(filename: str, *lines: str):
        (tmp_path / filename).write_text("\r\n".join([POSTING_HEADER, *lines]))
        return load_extracts(
            Sources(spark, {}), f"{tmp_path}/out", str(tmp_path / filename)
        )

    load_csv(
        "first.csv",
        "1,2024-01-01T06:00:00,,a,,,,,,,,",
        "2,2024-01-08T06:00:00,,b,,,,,,,,",
    )
    invalid_lines = [
        "x,2024-01-08T06:00:00,,,,,,,,,,",
        "4,2024-01-08T06:00:00,short",
        "5,,,,,,,,,,,",
        "6,2024-01-01T06:00:00,,,,[,,,,,,",
    ]
    loaded_df = load_csv(
        "second.csv", "3,2024-01-08T06:00:00,,c,,[],,,,,,", *invalid_lines
    )

    assert collect_sorted_rows(loaded_df, "job_id", "fetch_date", "tags") == [
        (1, date(2024, 1, 1), None),
        (3, date(2024, 1, 8), []),
    ]
    reasons = [
        reason
        for (reason,) in read_snapshot_rows(spark, tmp_path / "out/rejected", "problem")
    ]
    assert reasons == [
        "bad_tags",
        "malformed_record",
        "malformed_record",
        "missing_key",
    ]


def test_new_board_requires_only_field_mapping(spark, tmp_path):
    board = Board("third", "ads", {"job_id": "meta.number", "title": "name"})
    body = json.dumps(
        {
            "ads": [
                {"meta": {"number": "7"}, "name": "DBA"},
                {"meta": {"number": 7.0}},
                3,
            ]
        }
    )
    sources = make_sources(
        spark, tmp_path, (1, "third", day(0), body), page(2, {"id": 1})
    )
    merged_df = merge_boards(sources, f"{tmp_path}/out", [board])

    assert collect_sorted_rows(merged_df, "source", "job_id", "title", "company") == [
        ("third", 7, "DBA", None)
    ]
    assert read_snapshot_rows(
        spark, tmp_path / "out/rejected", "payload_id", "position", "problem"
    ) == [
        (1, 1, "bad_id"),
        (1, 2, "not_a_record"),
        (2, -1, "unknown_source"),
    ]
    with pytest.raises(ValueError, match="job_id"):
        Board("fourth", "ads", {"title": "name"})


def test_upserts_are_order_independent_and_idempotent(spark, tmp_path):
    history = [(1, day(5), None, "posted"), (2, day(5), None, "posted"), (3, day(5))]
    postings_df = make_df(spark, SCHEMAS["job_postings"], history)
    batches = [
        [
            page(
                1,
                {"id": 1, "title": "late page"},
                {"id": 4, "title": "old"},
                {"id": None},
                fetched=day(1),
            )
        ],
        [
            page(
                2,
                {"id": 2, "title": "same time"},
                {"id": 4, "title": "new"},
                {"id": 4},
                fetched=day(5),
            )
        ],
    ]
    for i, ordered_batches in enumerate(permutations(batches)):
        store = VacancyStore(spark, f"{tmp_path}/{i}")
        for batch in (*ordered_batches, ordered_batches[0]):
            store.start_from(postings_df)
            store.merge(make_df(spark, SCHEMAS["job_payloads"], batch))
        assert collect_sorted_rows(store.read().drop("company", "location")) == [
            (1, "posted", day(1), day(5), "matched"),
            (2, "same time", day(5), day(5), "matched"),
            (3, None, day(5), day(5), "kept"),
            (4, None, day(1), day(5), "inserted"),
        ]
        assert collect_sorted_rows(
            store.rejected.read(), "payload_id", "problem", "raw_text"
        ) == [(1, "bad_id", '{"id":null}')]


def test_market_report_writes_tables_and_one_csv_per_dimension(spark, tmp_path):
    jobs = [
        {"id": 1, "title": "DBA", "tags": ["SQL", "java"], "location": "Peru"},
        {"id": 2, "description": "<b>SQL</b>"},
        {},
    ]
    target = tmp_path / "out"
    publish_market_report(
        make_sources(spark, tmp_path, page(1, *jobs), page(2, *jobs)), str(target)
    )

    header = ["label", "vacancies", "share", "demand_rank"]
    assert read_csv_rows(spark, target / "skill_summary") == [
        header,
        ["SQL", "2", "1.0", "1"],
        ["Java", "1", "0.5", "2"],
    ]
    regions = [["LATAM", "1", "0.5", "1"], ["Unknown", "1", "0.5", "1"]]
    assert read_csv_rows(spark, target / "region_summary") == [header, *regions]
    assert read_snapshot_rows(spark, target / "skills") == [
        (1, "Java"),
        (1, "SQL"),
        (2, "SQL"),
    ]
    assert read_snapshot_rows(spark, target / "vacancies", "job_id", "role") == [
        (1, "Database Administrator"),
        (2, "Other"),
    ]
    assert read_snapshot_rows(spark, target / "rejected", "payload_id", "problem") == [
        (1, "bad_id"),
        (2, "bad_id"),
    ]
