"""Output tables with atomic, idempotent writes, so that an interrupted job is safe to rerun.

Each write goes to its own folder and is committed only once an empty marker file of the same name exists
under ``_commits``, so readers never see a partial write. A write whose commit number already exists is
skipped, which makes batch retries idempotent. This module never deletes files.

A table at ``catalog:database.name/part`` stores its files in the database's folder, and any Spark job can
read its current rows through the view ``database.name_part``.

Concurrent writers to the same table are not supported.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from waymark.concurrency import run_concurrently
from waymark.operators.selection import first_per_key, build_key_range_filter
from waymark.operators.skew import semi_join
from waymark.sources.catalog import CATALOG_PREFIX
from waymark.sources.files import (
    create_marker,
    list_names,
    read_lines,
    get_total_bytes,
    write_bytes,
)

# Small Parquet pages let a lookup of a few keys skip nearly all of a sorted file.
_ROWS_PER_SORTED_PAGE = 2_000


def resolve_location(spark: SparkSession, target: str) -> str:
    """Resolve a target, given as a path or a catalog name, to its storage folder."""
    if not target.startswith(CATALOG_PREFIX):
        return target
    name, separator, subpath = target.removeprefix(CATALOG_PREFIX).partition("/")
    database, _, table = name.rpartition(".")
    return f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri}/{table}{separator}{subpath}"


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimizer can prune from any plan."""
    return (
        spark.range(0)
        .select(lit(None).cast(StructType.fromDDL(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


class Commit(NamedTuple):
    """A completed write. A ``full`` commit is a snapshot of the table, and a ``delta`` is an incremental change.

    A ``delta2`` compacts the consecutive deltas before it, a ``delta3`` compacts ``delta2`` commits, and so on.
    """

    number: int
    kind: str
    name: str


class Table:
    """Base class for tables stored as a sequence of numbered commits."""

    def __init__(self, spark: SparkSession, target: str, schema: str | None = None):
        self.spark = spark
        self.path = resolve_location(spark, target)
        self.schema = schema
        self._view = (
            target.removeprefix(CATALOG_PREFIX).replace("/", "_")
            if target.startswith(CATALOG_PREFIX)
            else None
        )

    def commits(self, as_of: int | None = None) -> list[Commit]:
        """Return the active commits, oldest first, optionally as of a commit number."""
        active: list[Commit] = []
        for commit in self._history():
            if as_of is None or commit.number <= as_of:
                active = [
                    previous
                    for previous in active
                    if previous.kind >= commit.kind != "full"
                ] + [commit]
        return active

    def last_number(self) -> int | None:
        """Return the latest commit number, or ``None`` if there are no commits."""
        return max((commit.number for commit in self._history()), default=None)

    def next_number(self) -> int:
        """Return the next unused commit number."""
        last = self.last_number()
        return 0 if last is None else last + 1

    def has_commit(self, number: int) -> bool:
        """Return whether a commit with this number exists."""
        return any(commit.number == number for commit in self._history())

    def update_view(self) -> None:
        """Point the table's catalog view, if it has one, at the current commits."""
        if self._view and self.commits() and (query := self._view_query()):
            self.spark.sql(f"CREATE OR REPLACE VIEW {self._view} AS {query}")

    def _view_query(self) -> str | None:
        return f"SELECT * FROM {self._files(self.commits())}"

    def _files(self, commits: Sequence[Commit]) -> str:
        return (
            f"parquet.`{self.path}/{{{','.join(commit.name for commit in commits)}}}`"
        )

    def _history(self) -> list[Commit]:
        names = list_names(self.spark, f"{self.path}/_commits")
        return [
            Commit(int(name.split("-")[0]), name.split("-")[1], name) for name in names
        ]

    def _commit(self, number: int, kind: str, write: Callable[[str], None]) -> None:
        # The random suffix prevents a retry from colliding with files left by an interrupted attempt.
        name = f"{number:018d}-{kind}-{uuid.uuid4().hex[:8]}"
        write(name)
        create_marker(self.spark, f"{self.path}/_commits/{name}")
        self.update_view()

    def _read(self, commits: Sequence[Commit], schema: str) -> DataFrame:
        if not commits:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{commit.name}" for commit in commits)
        )


class SnapshotTable(Table):
    """A Parquet table that is fully replaced on each run."""

    def replace(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Publish ``df`` and return the stored snapshot. If ``check`` raises, the previous snapshot remains current."""

        def write(name: str) -> None:
            self._save(df, f"{self.path}/{name}")
            if check:
                check(self._load(f"{self.path}/{name}", df.schema))

        self._commit(self.next_number(), "full", write)
        return self._load(self.location(), df.schema)

    def location(self) -> str:
        """Return the current snapshot's folder, whose files other tools can read directly."""
        if not (commits := self.commits()):
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return f"{self.path}/{commits[-1].name}"

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._load(self.location())

    def _save(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _load(self, folder: str, schema: StructType | None = None) -> DataFrame:
        return self.spark.read.load(folder, "parquet", schema)


def publish_tables(
    target: str, table_cls: type[SnapshotTable] = SnapshotTable, **tables: DataFrame
) -> list[DataFrame]:
    """Replace tables under ``target`` concurrently and return the stored snapshots. Each commits independently."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(table_cls(spark, f"{target}/{name}").replace, df)
        for name, df in tables.items()
    )
    return run_concurrently(spark, *writes)


class Journal(Table):
    """A job progress log with one small JSON entry per commit."""

    def record(self, number: int, entry: dict) -> None:
        """Write ``entry`` as commit ``number``."""
        content = json.dumps(entry).encode()
        self._commit(
            number,
            "delta",
            lambda name: write_bytes(self.spark, f"{self.path}/{name}.json", content),
        )

    def entry(self, number: int) -> dict:
        """Return the latest entry as of a commit number."""
        return json.loads(
            "".join(
                read_lines(
                    self.spark, f"{self.path}/{self.commits(number)[-1].name}.json"
                )
            )
        )


class _CompactingTable(Table):
    """A table that adds a delta on each write and compacts every ``max_deltas`` deltas of the same level into one.

    The number of files to open therefore grows logarithmically with the number of writes. With ``sort_by``,
    files are sorted by that column, so ``seek`` reads little more than the requested rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        schema: str,
        max_deltas: int = 16,
        sort_by: str | None = None,
    ):
        super().__init__(spark, target, schema)
        self.max_deltas = max_deltas
        self.sort_by = sort_by

    def read(self, as_of: int | None = None, where: Column | None = None) -> DataFrame:
        """Read the table, optionally as of a commit number. ``where`` must reference only immutable columns."""
        return self._rows(self.commits(as_of), lit(True) if where is None else where)

    def seek(self, keys_df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return the rows whose integer ``sort_by`` key appears in ``keys_df``."""
        if not self.commits(as_of):
            return self.read(as_of)
        return semi_join(
            self.read(as_of, build_key_range_filter(keys_df, self.sort_by)),
            keys_df,
            self.sort_by,
        )

    def _deltas(self, numbers: Sequence[int]) -> list[Commit]:
        return [
            commit
            for commit in self._history()
            if commit.kind == "delta" and commit.number in numbers
        ]

    def _rows(self, commits: Sequence[Commit], where: Column) -> DataFrame:
        return self._read(commits, self.schema).filter(where)

    def _merge(self, deltas: Sequence[Commit], kind: str) -> tuple[str, DataFrame]:
        return kind, self._read(deltas, self.schema)

    def _add(self, number: int, kind: str, df: DataFrame) -> None:
        writer = df.write
        if self.sort_by:
            writer = df.sortWithinPartitions(self.sort_by).write
            writer = writer.option(
                "parquet.page.row.count.limit", _ROWS_PER_SORTED_PAGE
            )
        self._commit(number, kind, lambda name: writer.parquet(f"{self.path}/{name}"))

        deltas = [
            commit
            for commit in self.commits(as_of=number)
            if commit.kind == kind != "full"
        ]
        if len(deltas) >= self.max_deltas:
            kind, compacted = self._merge(
                deltas, f"delta{int(kind.removeprefix('delta') or 1) + 1}"
            )
            self._add(
                number,
                kind,
                (
                    compacted.repartitionByRange(self.sort_by)
                    if self.sort_by
                    else compacted
                ),
            )


class AppendLog(_CompactingTable):
    """An append-only table."""

    def append(self, df: DataFrame, number: int) -> DataFrame:
        """Append ``df`` as commit ``number`` unless it already exists, and return that commit's rows."""
        if not self.has_commit(number):
            self._add(number, "delta", df)
        return self.added([number])

    def added(self, numbers: Sequence[int]) -> DataFrame:
        """Return the rows appended by the given commits."""
        return self._read(self._deltas(numbers), self.schema)


class KeyedTable(_CompactingTable):
    """A merge-on-read table with one row per key, maintained by upserts.

    An upsert writes only the changed rows, which readers merge with the latest full snapshot. If the deltas total
    at least half the size of that snapshot when compaction is due, a new full snapshot is written instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        schema: str,
        key: Sequence[str],
        **layout,
    ):
        super().__init__(spark, target, schema, **layout)
        self.key = list(key)

    def upsert(
        self,
        df: DataFrame,
        number: int | None = None,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by key, and delete the keys in ``withdrawn`` that are not in ``df``."""
        number = self.next_number() if number is None else number
        if self.has_commit(number):
            self.update_view()
        elif not self.commits(as_of=number):
            self._add(number, "full", df)
        else:
            changes = df.withColumn("_withdrawn", lit(False))
            if withdrawn is not None:
                tombstones = withdrawn.select(*self.key, lit(True).alias("_withdrawn"))
                changes = changes.unionByName(tombstones, allowMissingColumns=True)
            self._add(
                number,
                "delta",
                changes.withColumn("_number", lit(number).cast("bigint")),
            )

    def keys_written(self, numbers: Sequence[int]) -> DataFrame:
        """Return the keys upserted or deleted by the given commits, excluding the initial load."""
        return self._changes(self._deltas(numbers)).select(self.key)

    def rows_written(self, numbers: Sequence[int]) -> DataFrame:
        """Return each key's latest row unless deleted, reading only these consecutive commits (not the initial load)."""
        latest = self._newest(self._changes(self._deltas(numbers))).filter(
            ~col("_withdrawn")
        )
        return latest.drop("_withdrawn", "_number")

    def _rows(self, commits: Sequence[Commit], where: Column) -> DataFrame:
        base = super()._rows(commits[:1], where)
        if len(commits) <= 1:
            return base
        changes = self._changes(commits[1:]).filter(where)
        unchanged = base.join(changes.select(self.key), self.key, "left_anti")
        latest = self._newest(changes).filter(~col("_withdrawn"))
        return unchanged.select(base.columns).union(latest.select(base.columns))

    def _merge(self, deltas: Sequence[Commit], kind: str) -> tuple[str, DataFrame]:
        base_size, *delta_sizes = (
            get_total_bytes(self.spark, f"{self.path}/{commit.name}")
            for commit in self.commits(deltas[-1].number)
        )
        if 2 * sum(delta_sizes) >= base_size:
            return "full", self.read(deltas[-1].number)
        return kind, self._newest(self._changes(deltas))

    def _changes(self, deltas: Sequence[Commit]) -> DataFrame:
        return self._read(deltas, f"{self.schema}, _withdrawn boolean, _number bigint")

    def _newest(self, changes: DataFrame) -> DataFrame:
        return first_per_key(changes, self.key, [desc("_number"), "_withdrawn"])

    def _view_query(self) -> str:
        base, *deltas = self.commits()
        columns = ", ".join(StructType.fromDDL(self.schema).names)
        key = ", ".join(self.key)
        if not deltas:
            return f"SELECT {columns} FROM {self._files([base])}"
        return f"""
            SELECT {columns} FROM {self._files([base])} ANTI JOIN {self._files(deltas)} USING ({key})
            UNION ALL
            SELECT {columns} FROM (
                SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _number DESC, _withdrawn) AS _position
                FROM {self._files(deltas)}
            )
            WHERE _position = 1 AND NOT _withdrawn
        """


class DailyTable(Table):
    """A table partitioned by day, where each write overwrites only the partitions present in its input."""

    def __init__(self, spark: SparkSession, target: str, schema: str, day: str):
        super().__init__(spark, target, schema)
        self.day = day

    def replace_days(self, df: DataFrame, number: int | None = None) -> None:
        """Overwrite the day partitions present in ``df``. Large partitions are written by multiple tasks."""

        def write(name: str) -> None:
            output_df = df.hint("rebalance", self.day).withColumn("commit", lit(name))
            output_df.write.partitionBy(self.day, "commit").parquet(
                self.path, mode="append"
            )

        number = self.next_number() if number is None else number
        if not self.has_commit(number):
            self._commit(number, "delta", write)

    def read(self, as_of: int | None = None, days: Sequence | None = None) -> DataFrame:
        """Read the table or selected ``days``, optionally as of a commit number. Day filters prune partitions."""
        folders = [
            f"{self.path}/{self.day}={day}/commit={name}"
            for day, name in self._versions(as_of, days).items()
        ]
        empty_df = self._read([], self.schema)
        if not folders:
            return empty_df
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
            .select(empty_df.columns)
        )

    def _versions(
        self, as_of: int | None = None, days: Sequence | None = None
    ) -> dict[str, str]:
        """Map each day to the name of the latest commit that wrote it."""

        def list_partition_values(folder: str, column: str) -> list[str]:
            return [
                name.partition("=")[2]
                for name in list_names(self.spark, folder)
                if name.startswith(f"{column}=")
            ]

        committed = {commit.name for commit in self.commits(as_of)}
        return {
            day: max(names)
            for day in (
                list_partition_values(self.path, self.day)
                if days is None
                else map(str, days)
            )
            if (
                names := committed.intersection(
                    list_partition_values(f"{self.path}/{self.day}={day}", "commit")
                )
            )
        }

    def _view_query(self) -> str | None:
        active_partitions = ", ".join(
            f"'{day} {name}'" for day, name in self._versions().items()
        )
        columns = ", ".join(StructType.fromDDL(self.schema).names)
        query = f"SELECT {columns} FROM parquet.`{self.path}` WHERE concat({self.day}, ' ', commit) IN ({active_partitions})"
        return query if active_partitions else None
