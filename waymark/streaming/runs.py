"""Helpers for processing a stream's available data in micro-batches with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from waymark.sources.scratch import materialize, scratch_scope
from waymark.sources.tables import AppendLog, KeyedTable, resolve_location


def process_available_batches(
    stream: DataFrame, target: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` for each new micro-batch since the last run, then return.

    After a restart, Spark replays the unfinished batch with the same ID. ``process_batch`` must
    therefore commit under ``batch_id`` and read previous state as of ``batch_id - 1``. The
    checkpoint is stored inside ``target`` so that it always stays with the output tables.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    checkpoint_path = f"{resolve_location(stream.sparkSession, target)}/_progress"
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    writer.foreachBatch(process_with_cleanup).trigger(
        availableNow=True
    ).start().awaitTermination()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, target: str, key: str
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into the table at ``target``, and return the table."""
    table = KeyedTable(
        aggregate_df.sparkSession,
        target,
        aggregate_df.schema.toNullable().toDDL(),
        [key],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_commit(batch_id):
            # Force evaluation of the replayed batch: Spark only commits its state when the batch is consumed.
            batch_df.write.format("noop").save(mode="append")
        table.upsert(batch_df, batch_id)

    process_available_batches(aggregate_df, target, upsert_batch)
    return table.read()


def merge_into(
    table: KeyedTable,
    batch_df: DataFrame,
    batch_id: int,
    agg_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Aggregate a batch to one row per key, re-aggregate it with the matching rows in ``table``, and upsert."""
    updates = agg_fn(batch_df)
    if table.commits(as_of=batch_id - 1):
        updates = materialize(updates)
        updates = agg_fn(updates.unionByName(table.seek(updates, batch_id - 1)))
    table.upsert(updates, batch_id)


class DistinctCounts:
    """Exact counts of distinct members per group, handling late and duplicate records.

    ``group`` and ``member`` are DDL column definitions. The first group column must be a date, so that
    each batch is deduplicated only against stored records for the same dates.
    """

    def __init__(
        self, spark: SparkSession, target: str, group: str, member: str, count: str
    ):
        self._group = StructType.fromDDL(group).names
        self._count = count
        self._seen = AppendLog(
            spark, f"{target}/seen", f"{group}, {member}", sort_by=self._group[0]
        )
        self.table = KeyedTable(
            spark, f"{target}/counts", f"{group}, {count} bigint", self._group
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Increment the counts with the batch's distinct records that were not seen in an earlier batch."""
        date_col = self._group[0]
        new_records = batch_df.distinct()
        if self._seen.commits(as_of=batch_id - 1):
            new_records = materialize(new_records)
            dates = [
                row[date_col]
                for row in new_records.select(date_col).distinct().collect()
            ]
            new_records = new_records.join(
                self._seen.read(batch_id - 1).filter(col(date_col).isin(dates)),
                batch_df.columns,
                "left_anti",
            )
        increments = (
            self._seen.append(new_records, batch_id).groupBy(self._group).count()
        )
        totals = increments.join(
            self.table.read(batch_id - 1), self._group, "left"
        ).select(
            *self._group,
            (col("count") + coalesce(self._count, lit(0))).alias(self._count),
        )
        self.table.upsert(totals, batch_id)
