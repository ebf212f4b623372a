"""Tests for sources, scratch storage, result tables and CSV I/O."""

from datetime import date, datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.builders import Stopped, make_df, settings, stop_at_commit, write_tables
from tests.comparison import collect_sorted_rows
from waymark.sources.catalog import SourceError, Sources
from waymark.sources.csv_files import CsvExport, read_csv, write_csv
from waymark.sources.scratch import materialize, scratch_scope
from waymark.sources.tables import AppendLog, DailyTable, KeyedTable, SnapshotTable

SCHEMA = "id bigint, value string"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def test_schema_check_reports_all_errors(spark, tmp_path):
    sources = Sources.in_folder(spark, write_tables(tmp_path))
    sources.check("crm_main", "job_postings")
    invalid_df = make_df(
        spark, "main_id string, macro_id bigint, project_id bigint, extra int", []
    )
    with pytest.raises(
        SourceError,
        match="main_id is string, expected bigint; crm_main.customer_id is missing",
    ):
        sources.with_tables(crm_main=invalid_df).check("crm_main")
    with pytest.raises(SourceError, match="crm_mains"):
        sources.with_tables(crm_mains="somewhere")


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_tables(
    spark, tmp_path
):
    (tmp_path / "other").write_text("not ours")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            outer_df = materialize(spark.range(2))
            with scratch_scope(spark):
                assert str(tmp_path) in materialize(spark.range(3)).inputFiles()[0]
    assert outer_df.count() == 2
    assert len(list(tmp_path.iterdir())) == 2
    assert (tmp_path / "other").exists()


def test_failed_or_rejected_write_preserves_previous_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_df(spark, SCHEMA, [(1, "old")]))

    with pytest.raises(PySparkException):
        table.replace(
            spark.range(2).select(
                "id", raise_error("stopped").cast("string").alias("value")
            )
        )
    with pytest.raises(pytest.fail.Exception):
        table.replace(
            make_df(spark, SCHEMA, [(2, "bad")]),
            check=lambda df: pytest.fail("rejected"),
        )
    assert collect_sorted_rows(table.read()) == [(1, "old")]

    table.replace(make_df(spark, SCHEMA, [(3, "new")]))
    assert collect_sorted_rows(spark.read.parquet(table.location())) == [(3, "new")]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(log.read()) == []
    log.append(make_df(spark, SCHEMA, [(1, "a")]), 0)
    log.append(make_df(spark, SCHEMA, [(2, "b")]), 1)
    assert collect_sorted_rows(
        log.append(make_df(spark, SCHEMA, [(3, "again")]), 1)
    ) == [(2, "b")]
    assert collect_sorted_rows(log.read()) == [(1, "a"), (2, "b")]
    assert collect_sorted_rows(log.read(as_of=0)) == [(1, "a")]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], max_deltas=2)
    rng, expected, versions = Random(1), {}, []
    for batch_id in range(6):
        *upserted_keys, deleted_key = rng.sample(range(6), 3)
        rows = [(key, f"v{batch_id}") for key in upserted_keys]
        table.upsert(
            make_df(spark, SCHEMA, rows),
            batch_id,
            withdrawn=make_df(spark, "id bigint", [(deleted_key,)]),
        )
        table.upsert(
            make_df(spark, SCHEMA, [(deleted_key, "repeated batch")]), batch_id
        )
        expected = {
            key: value
            for key, value in (expected | dict(rows)).items()
            if key != deleted_key
        }
        versions.append(sorted(expected.items()))
        assert len(table.commits()) <= 2
    assert [
        collect_sorted_rows(table.read(as_of=batch_id)) for batch_id in range(6)
    ] == versions


def test_small_deltas_are_compacted_without_rewriting_large_table(spark, tmp_path):
    log = AppendLog(spark, f"{tmp_path}/log", SCHEMA, max_deltas=2, sort_by="id")
    table = KeyedTable(
        spark, f"{tmp_path}/table", SCHEMA, ["id"], max_deltas=2, sort_by="id"
    )
    table.upsert(spark.range(20_000).selectExpr("id", "md5(string(id)) AS value"))
    for batch_id in range(1, 6):
        batch_df = make_df(spark, SCHEMA, [(batch_id % 3, f"v{batch_id}")])
        assert collect_sorted_rows(
            log.append(batch_df, batch_id)
        ) == collect_sorted_rows(batch_df)
        table.upsert(batch_df, batch_id, withdrawn=spark.range(batch_id % 3, 4))
    assert [commit.kind for commit in log.commits()] == ["delta3", "delta"]
    assert [commit.kind for commit in table.commits()] == ["full", "delta3", "delta"]
    assert collect_sorted_rows(log.seek(spark.range(1, 2))) == [(1, "v1"), (1, "v4")]
    assert collect_sorted_rows(table.seek(spark.range(4))) == [
        (0, "v3"),
        (1, "v4"),
        (2, "v5"),
    ]
    assert table.seek(spark.range(-500, 30_000, 10)).count() == 2000


def test_catalog_table_exposes_only_committed_partitions(spark, database):
    schema = "id bigint, day date"
    table = DailyTable(spark, f"catalog:{database}.archive/days", schema, "day")
    table.replace_days(make_df(spark, schema, [(1, MONDAY), (2, TUESDAY)]))
    table.replace_days(make_df(spark, schema, [(3, TUESDAY)]))
    assert collect_sorted_rows(spark.table(f"{database}.archive_days")) == [
        (1, MONDAY),
        (3, TUESDAY),
    ]


def test_daily_table_overwrites_only_partitions_in_committed_write(spark, tmp_path):
    schema = "id bigint, day date, value string"
    table = DailyTable(spark, str(tmp_path), schema, "day")
    table.replace_days(
        make_df(spark, schema, [(1, MONDAY, "a"), (2, TUESDAY, "b"), (3, TUESDAY, "c")])
    )
    table.replace_days(make_df(spark, schema, [(4, TUESDAY, "d")]))
    with stop_at_commit(tmp_path.name), pytest.raises(Stopped):
        table.replace_days(make_df(spark, schema, [(5, MONDAY, "never committed")]))

    assert collect_sorted_rows(table.read()) == [(1, MONDAY, "a"), (4, TUESDAY, "d")]
    assert sorted(path.name for path in tmp_path.glob("day=*")) == [
        "day=2024-01-01",
        "day=2024-01-02",
    ]


def test_csv_round_trips_arbitrary_text(spark, tmp_path):
    rng = Random(2)
    fragments = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "é",
        "🎉",
        "null",
        "a",
    ]
    texts = [
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randrange(2, 6))) for _ in range(2000)),
        "x" * 200_000,
    ]
    schema = "first string, at timestamp_ntz, last string"
    rows = [
        (first, datetime(2024, 9, 29, 2, 30, 0, 1), last)
        for first, last in zip(texts, reversed(texts))
    ]
    write_csv(make_df(spark, schema, [*rows, ("", None, None)]), f"{tmp_path}/out")
    actual = collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/out", schema), "first", "at", "last"
    )
    assert actual == [(None, None, None), *sorted(rows)]


def test_export_writes_standard_csv(spark, tmp_path):
    export = CsvExport(spark, str(tmp_path))
    export.replace(
        make_df(
            spark,
            "id bigint, tags array<string>, note string",
            [(1, ["a"], 'say "hi"')],
        ).coalesce(1)
    )
    (file,) = Path(export.location()).glob("*.csv")
    assert file.read_text() == 'id,tags,note\n1,"[""a""]","say ""hi"""\n'


def test_single_column_export_preserves_null_and_blank_values(spark, tmp_path):
    df = make_df(spark, "value string", [(None,), ("a",), (" ",)])
    assert collect_sorted_rows(CsvExport(spark, str(tmp_path)).replace(df)) == [
        (None,),
        (" ",),
        ("a",),
    ]
