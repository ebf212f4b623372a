"""Ingestion jobs over a folder of source tables. Each writes to a scratch folder and returns its output."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waymark.functions.times import timestamp_literal
from waymark.plans.ingest import archive, extracts, inspection, merging
from waymark.sources.catalog import Sources
from waymark.sources.scratch import new_scratch_folder


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw payload so that failed fetches can be detected and retried."""
    return inspection.validate_payloads(
        Sources.in_folder(spark, data_dir), new_scratch_folder(spark)
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types each job board returns, and when they were observed."""
    return inspection.build_field_inventory(
        Sources.in_folder(spark, data_dir)["job_payloads"]
    )


def vacancy_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the global board's records to CSV with one column per key, and read them back."""
    return extracts.extract_vacancies(
        Sources.in_folder(spark, data_dir), new_scratch_folder(spark), dated=False
    )


def vacancy_archive_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive new payloads via CSV extracts and return monthly skill demand, including historical postings."""
    sources = Sources.in_folder(spark, data_dir)
    return archive.update_vacancy_archive(
        sources, new_scratch_folder(spark), extracts=new_scratch_folder(spark)
    )


def vacancy_source_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each vacancy from both job boards in a common schema."""
    return merging.merge_boards(
        Sources.in_folder(spark, data_dir), new_scratch_folder(spark)
    )


def vacancy_upsert(
    spark: SparkSession,
    data_dir: str,
    batch_ends: Sequence[datetime] = (datetime(2024, 11, 15),),
) -> DataFrame:
    """Upsert raw payloads into historical postings, in one batch per cutoff in ``batch_ends`` plus one for the rest."""
    sources = Sources.in_folder(spark, data_dir)
    store = merging.VacancyStore(spark, new_scratch_folder(spark))
    store.start_from(sources["job_postings"])
    remaining = sources["job_payloads"]
    for batch_end in batch_ends:
        in_batch = col("fetched_at") < timestamp_literal(batch_end)
        store.merge(remaining.filter(in_batch))
        remaining = remaining.filter(~in_batch)
    store.merge(remaining)
    return store.read()
