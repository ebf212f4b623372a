"""Streaming jobs that incrementally update job market history from new pages and extracts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, to_date

from waymark.plans.market.vocabulary import Vocabulary
from waymark.sources.boards import (
    BOARDS,
    REJECT_SCHEMA,
    Board,
    get_latest_records,
    read_vacancies,
    split_rejects,
)
from waymark.sources.catalog import Sources
from waymark.sources.scratch import materialize
from waymark.sources.tables import AppendLog, DailyTable, KeyedTable, SnapshotTable
from waymark.streaming.runs import DistinctCounts, process_available_batches

SNAPSHOT_SCHEMA = (
    "snapshot_date date, source string, job_id bigint, title string, role string, fetched_at timestamp_ntz,"
    " payload_id bigint, position int"
)

_VACANCY_KEYS = ["source", "job_id"]
_FIRST_SEEN_SCHEMA = "source string, job_id bigint, first_day date"
_COUNT_SCHEMA = "snapshot_date date, source string, role string, vacancies bigint, new_vacancies bigint"


def track_vacancies(
    sources: Sources, target: str, boards: Sequence[Board] = BOARDS
) -> DataFrame:
    """Merge new pages into the daily snapshots in ``target/snapshots``, and publish ``target/role_counts`` from them.

    A late-arriving page is merged into the snapshot for its fetch date. Counts are recomputed only for that date
    and for any first-seen dates it supersedes. Invalid pages and records are written to ``target/rejected``.
    """
    sources.check("job_terms")
    spark = sources.spark
    vocabulary = Vocabulary(sources["job_terms"])
    snapshots = DailyTable(
        spark, f"{target}/snapshots", SNAPSHOT_SCHEMA, "snapshot_date"
    )
    first_seen = KeyedTable(
        spark,
        f"{target}/first_seen",
        _FIRST_SEEN_SCHEMA,
        _VACANCY_KEYS,
        sort_by="job_id",
    )
    counts = KeyedTable(
        spark,
        f"{target}/daily_counts",
        _COUNT_SCHEMA,
        ["snapshot_date", "source", "role"],
    )
    reject_log = AppendLog(spark, f"{target}/rejected", REJECT_SCHEMA)

    def process_batch(payloads: DataFrame, batch_id: int) -> None:
        records, rejects = split_rejects(read_vacancies(payloads, boards, ["title"]))
        reject_log.append(rejects, batch_id)
        incoming = records.withColumn("snapshot_date", to_date("fetched_at"))
        affected_dates = _collect_distinct_days(incoming, "snapshot_date")
        existing = snapshots.read(batch_id - 1, affected_dates).drop("role")
        latest_records = get_latest_records(
            incoming.unionByName(existing), ["snapshot_date", *_VACANCY_KEYS]
        )
        classified = vocabulary.classify(latest_records, "role", keep=existing.columns)
        snapshots.replace_days(classified.select(*existing.columns, "role"), batch_id)

        batch_first_seen = incoming.groupBy(_VACANCY_KEYS).agg(
            F.min("snapshot_date").alias("snapshot_date")
        )
        joined = batch_first_seen.join(
            first_seen.seek(incoming, batch_id - 1), _VACANCY_KEYS, "left"
        )
        first_seen_updates = materialize(
            joined.filter("first_day IS NULL OR snapshot_date < first_day")
        )
        first_seen.upsert(
            first_seen_updates.selectExpr(*_VACANCY_KEYS, "snapshot_date AS first_day"),
            batch_id,
        )

        affected_dates = sorted(
            {*affected_dates, *_collect_distinct_days(first_seen_updates, "first_day")}
        )
        affected_snapshots = snapshots.read(batch_id, affected_dates)
        stale_counts = counts.read(
            batch_id - 1, col("snapshot_date").isin(affected_dates)
        )
        counts.upsert(
            role_counts(
                affected_snapshots, first_seen.seek(affected_snapshots, batch_id)
            ),
            batch_id,
            withdrawn=stale_counts,
        )

    process_available_batches(sources.stream("job_payloads"), target, process_batch)
    return SnapshotTable(spark, f"{target}/role_counts").replace(counts.read())


def role_counts(snapshots: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Count total and new vacancies per date, board and role. A vacancy is new on the date it was first seen."""
    is_new = col("snapshot_date") == col("first_day")
    # Each vacancy has at most one row per day, so the join keys are not skewed.
    by_role = snapshots.join(first_seen, _VACANCY_KEYS).groupBy(
        "snapshot_date", "source", "role"
    )
    return by_role.agg(
        count("*").alias("vacancies"), count_if(is_new).alias("new_vacancies")
    )


def track_skill_demand(sources: Sources, target: str) -> DataFrame:
    """Incrementally count distinct vacancies per fetch date, region and skill."""
    sources.check("job_terms")
    vocabulary = Vocabulary(sources["job_terms"])
    counts = DistinctCounts(
        sources.spark,
        target,
        group="fetch_date date, region string, skill string",
        member="job_id bigint",
        count="vacancies",
    )

    def count_batch(postings: DataFrame, batch_id: int) -> None:
        dedup_keys = ["job_id", "fetched_at"]
        classified = vocabulary.classify(
            postings.dropDuplicates(dedup_keys), "skill", "place", keep=dedup_keys
        )
        demand = classified.withColumn("region", explode("regions")).withColumn(
            "skill", explode("skills")
        )
        counts.add(
            demand.select(
                to_date("fetched_at").alias("fetch_date"), "region", "skill", "job_id"
            ),
            batch_id,
        )

    postings_stream = sources.stream("job_postings").select(
        "job_id", "fetched_at", "title", "tags", "description", "location"
    )
    process_available_batches(postings_stream, target, count_batch)
    return counts.table.read()


def _collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    return [day for (day,) in df.select(column).dropna().distinct().collect()]
