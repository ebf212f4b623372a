"""Ingest raw responses, saved one per file, into the table that all other vacancy jobs read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, unix_millis

from waymark.sources.catalog import SCHEMAS, Sources
from waymark.sources.files import (
    files_to_dataframe,
    list_files,
    list_names,
    escape_glob_path,
)
from waymark.sources.tables import resolve_location

_PAYLOAD_ID_EXPR = "xxhash64(path, modified, length)"


def collect_responses(sources: Sources, target: str, responses: str) -> DataFrame:
    """Append each new ``responses/<source>/<name>`` file to the ``job_payloads`` table at ``target``, exactly once.

    Each file version is a separate payload, so an overwritten file is ingested again. Empty files yield an empty
    body. ``fetched_at`` is the file's modification time. The target table itself tracks what has been ingested.
    """
    spark = sources.spark
    folder = resolve_location(sources.spark, target)
    files = files_to_dataframe(spark, list_files(spark, responses))
    if list_names(spark, folder):
        ingested_ids = (
            spark.read.schema(SCHEMAS["job_payloads"])
            .parquet(folder)
            .select("payload_id")
        )
        files = files.join(
            ingested_ids, expr(f"payload_id = {_PAYLOAD_ID_EXPR}"), "left_anti"
        )
    # Safe to collect: this is no larger than the file listing, which any file reader holds on the driver.
    new_files = files.collect()

    # Spark's readers return no rows for empty files, so append those separately.
    empty_files = [file for file in new_files if not file.length]
    if empty_files or not list_names(spark, folder):
        _append_payloads(
            files_to_dataframe(spark, empty_files).withColumn("content", lit("")),
            folder,
        )
    paths = [escape_glob_path(file.path) for file in new_files if file.length]
    for offset in range(0, len(paths), sources.files_per_batch):
        batch = spark.read.format("binaryFile").load(
            paths[offset : offset + sources.files_per_batch]
        )
        _append_payloads(
            batch.withColumn("modified", unix_millis("modificationTime")), folder
        )
    return spark.read.schema(SCHEMAS["job_payloads"]).parquet(folder)


def _append_payloads(files: DataFrame, folder: str) -> None:
    files.selectExpr(
        f"{_PAYLOAD_ID_EXPR} AS payload_id",
        "split_part(path, '/', -2) AS source",
        "timestampadd(MILLISECOND, modified, TIMESTAMP_NTZ '1970-01-01') AS fetched_at",
        "make_valid_utf8(string(content)) AS body",
    ).write.parquet(folder, mode="append")
