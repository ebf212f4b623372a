"""Inspect landed payloads: identify failed fetches and profile the fields each board returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    col,
    count,
    inline,
    map_entries,
    transform,
)

from waymark.functions.json_values import json_type
from waymark.operators.skew import lookup_join
from waymark.sources.boards import (
    BOARDS,
    Board,
    read_elements,
    read_pages,
    parse_record_id,
)
from waymark.sources.catalog import Sources
from waymark.sources.scratch import materialize, scratch_scope
from waymark.sources.tables import SnapshotTable


def validate_payloads(
    sources: Sources, target: str, boards: Sequence[Board] = BOARDS
) -> DataFrame:
    """Publish page validation results and id counts to ``target/verdicts``, and failed pages to ``target/rejected``."""
    sources.check("job_payloads")
    ids = array_compact(
        transform("records", lambda record: parse_record_id(record, boards))
    )
    validated = (
        read_pages(sources["job_payloads"], boards)
        .withColumn("ids", ids)
        .selectExpr(
            "payload_id",
            "source",
            "verdict",
            "bigint(array_size(records)) AS records",
            "bigint(array_size(records) - array_size(ids)) AS bad_ids",
            "bigint(array_size(ids) - array_size(array_distinct(ids))) AS repeated_ids",
            "fetched_at",
            "if(verdict = 'ok', NULL, body) AS body",
        )
    )
    with scratch_scope(sources.spark):
        validated = materialize(validated)
        rejects = validated.filter("verdict != 'ok'").select(
            "payload_id", "source", "fetched_at", "verdict", "body"
        )
        SnapshotTable(sources.spark, f"{target}/rejected").replace(rejects)
        return SnapshotTable(sources.spark, f"{target}/verdicts").replace(
            validated.drop("fetched_at", "body")
        )


def build_field_inventory(
    payloads: DataFrame, boards: Sequence[Board] = BOARDS
) -> DataFrame:
    """Profile each board's top-level record keys by JSON type, with record counts and first and last seen times."""
    # Prepend a null sentinel entry to each record so the same pass also counts each board's total records.
    entries = array_prepend(
        map_entries(col("record").cast("map<string, variant>")), None
    )
    field_stats = (
        read_elements(payloads, boards)
        .filter("problem IS NULL")
        .select("source", "fetched_at", inline(entries))
        .groupBy(
            "source", col("key").alias("field"), json_type("value").alias("json_type")
        )
        .agg(
            count("*").alias("records"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    field_stats = materialize(field_stats)
    totals = field_stats.filter("field IS NULL").select(
        "source", col("records").alias("total")
    )
    return lookup_join(
        field_stats.filter("field IS NOT NULL"), totals, ["source"]
    ).selectExpr(
        "source",
        "field",
        "json_type",
        "records",
        "records / total AS share",
        "first_seen",
        "last_seen",
    )
