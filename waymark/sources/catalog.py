"""Source table catalog: declared schemas and storage locations."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from waymark.concurrency import run_concurrently
from waymark.functions.times import timestamp_literal
from waymark.session import allow_duplicate_json_keys
from waymark.sources.files import hadoop_path

# Timestamps are UTC, except crm_deliveries.start_time, which is local.
SCHEMAS = {
    "crm_macros": "macro_id bigint, attributes string",
    "crm_main": "main_id bigint, macro_id bigint, project_id bigint, customer_id bigint",
    "crm_stages": "stage_id bigint, macro_id bigint, type string, created_at timestamp_ntz, loaded_at timestamp_ntz",
    "crm_docs": (
        "doc_id bigint, stage_id bigint, doc_type string, name string, status string, data string,"
        " loaded_at timestamp_ntz"
    ),
    "crm_status": "doc_id bigint, macro_id bigint, type string, created_at timestamp_ntz, loaded_at timestamp_ntz",
    "crm_proposals": "proposal_id string, attributes decimal(18,2)",
    "crm_contracts": "contract_id bigint, proposal_id string, macro_id bigint, active boolean",
    "crm_project_history": (
        "project_id bigint, contract_id bigint, attributes decimal(18,2), billing_status string,"
        " created_at timestamp_ntz"
    ),
    "crm_deliveries": "main_id bigint, services string, start_time timestamp_ntz",
    "crm_changes": (
        "change_id bigint, source string, operation string, loaded_at timestamp_ntz, macro_id bigint,"
        " macro_attributes string, main_id bigint, project_id bigint, customer_id bigint, proposal_id string,"
        " attributes decimal(18,2), contract_id bigint, active boolean, billing_status string,"
        " created_at timestamp_ntz, services string, start_time timestamp_ntz"
    ),
    "job_postings": (
        "job_id bigint, fetched_at timestamp_ntz, url string, title string, company string, tags array<string>,"
        " job_type string, work_mode string, published_at timestamp_ntz, location string, salary string,"
        " description string"
    ),
    "job_payloads": "payload_id bigint, source string, fetched_at timestamp_ntz, body string",
    "job_terms": "alias string, kind string, label string, family string",
}
CRM_TABLES = tuple(
    name for name in SCHEMAS if name.startswith("crm_") and name != "crm_changes"
)
LOADED_TABLES = tuple(name for name in CRM_TABLES if "loaded_at" in SCHEMAS[name])
# Prefix for a table in the session catalog, accepted wherever a location is expected.
CATALOG_PREFIX = "catalog:"
FILES_PER_BATCH = 10_000


class SourceError(ValueError):
    """Raised when a source table is misconfigured or does not match its declared schema."""


class Sources:
    """Source tables by name, each given as a Parquet location, as ``catalog:database.table`` or as a DataFrame.

    Streams process a backlog in micro-batches of ``files_per_batch`` files, limiting the work lost on interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, str | DataFrame],
        files_per_batch: int = FILES_PER_BATCH,
    ):
        if unknown := sorted(tables.keys() - SCHEMAS.keys()):
            raise SourceError(f"Unknown source tables: {', '.join(unknown)}")
        allow_duplicate_json_keys(spark)
        self.spark = spark
        self.files_per_batch = files_per_batch
        self._tables = dict(tables)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
    ) -> Self:
        """Create sources from ``folder/<name>.parquet`` paths, each a file or a folder of files."""
        return cls(
            spark,
            {name: f"{folder}/{name}.parquet" for name in SCHEMAS},
            files_per_batch,
        )

    def with_tables(self, **tables: str | DataFrame) -> Self:
        """Return a copy with the given tables overridden."""
        return type(self)(self.spark, self._tables | tables, self.files_per_batch)

    def loaded_before(self, cutoff: datetime) -> Self:
        """Return a copy with stages, documents and events filtered to those loaded strictly before ``cutoff``."""
        is_before_cutoff = col("loaded_at") < timestamp_literal(cutoff)
        return self.with_tables(
            **{name: self[name].filter(is_before_cutoff) for name in LOADED_TABLES}
        )

    def __getitem__(self, name: str) -> DataFrame:
        table = self._table(name)
        if isinstance(table, DataFrame):
            return table
        if name not in self._opened:
            if table.startswith(CATALOG_PREFIX):
                self._opened[name] = self._as_stored(name).select(
                    StructType.fromDDL(SCHEMAS[name]).names
                )
            else:
                self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                    table
                )
        return self._opened[name]

    def stream(self, name: str) -> DataFrame:
        """Read a table's incoming files as a stream with the declared schema."""
        location = self._table(name)
        if isinstance(location, DataFrame):
            raise SourceError(
                f"{name} must be given as a location to be read as a stream"
            )
        if location.startswith(CATALOG_PREFIX):
            return (
                self.file_stream()
                .table(location.removeprefix(CATALOG_PREFIX))
                .select(self[name].columns)
            )
        file_system, path = hadoop_path(self.spark, location)
        if file_system.isFile(path):
            # File streams accept only folders and globs, so build a glob that matches this one file.
            location = (
                f"{file_system.makeQualified(path).getParent()}/{{{path.getName()}}}"
            )
        return self.file_stream().schema(SCHEMAS[name]).parquet(location)

    def file_stream(self) -> DataStreamReader:
        """Return a file stream reader, raising ``maxFileAge`` so files much older than the newest are not skipped."""
        return self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )

    def check(self, *names: str) -> None:
        """Raise a single ``SourceError`` listing any missing columns and type mismatches. Extra columns are allowed."""
        errors = []
        for name, df in zip(
            names,
            run_concurrently(
                self.spark, *(partial(self._as_stored, name) for name in names)
            ),
        ):
            actual_types = dict(df.dtypes)
            for field in StructType.fromDDL(SCHEMAS[name]):
                expected = field.dataType.simpleString()
                actual = actual_types.get(field.name, "missing")
                if actual != expected:
                    errors.append(
                        f"{name}.{field.name} is {actual}, expected {expected}"
                    )
        if errors:
            raise SourceError("; ".join(errors))

    def _as_stored(self, name: str) -> DataFrame:
        table = self._table(name)
        if isinstance(table, DataFrame):
            return table
        if table.startswith(CATALOG_PREFIX):
            return self.spark.table(table.removeprefix(CATALOG_PREFIX))
        return self.spark.read.parquet(table)

    def _table(self, name: str) -> str | DataFrame:
        if name not in self._tables:
            raise SourceError(f"No location was given for {name}")
        return self._tables[name]
