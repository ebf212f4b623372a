"""Read and write standard CSV (header row, doubled quotes) so that text round-trips unchanged."""

import csv
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import StringType, StructField, StructType

from waymark.sources.files import list_files, read_lines
from waymark.sources.tables import SnapshotTable

CORRUPT_RECORD_COLUMN = "_unparsed"

# The parser preallocates space for a record's fields. Allow this many extra columns for malformed records.
_MAX_COLUMNS_HEADROOM = 20_480
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV is not splittable, so each file is read by a single task and its size must be capped.
_ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder. Nested values become JSON; nulls and empty strings both become empty fields."""
    json_columns = {
        name: to_json(name)
        for name, dtype in df.dtypes
        if dtype.startswith(("array", "map", "struct"))
    }
    df.withColumns(json_columns).write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        emptyValue="",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_ROWS_PER_FILE,
        # With a single column, an unquoted empty field would be a blank line, which readers skip.
        quoteAll=len(df.columns) == 1,
    ).csv(folder)


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Return a file's column names, or an empty tuple if it is empty or cannot be parsed as CSV."""
    with closing(read_lines(spark, path)) as lines:
        try:
            return tuple(
                next(csv.reader(line.removeprefix("\ufeff") for line in lines), ())
            )
        except csv.Error:
            return ()


def read_csv(
    spark: SparkSession, location: str | Sequence[str], schema: str
) -> DataFrame:
    """Recursively read CSV files from one or more locations, matching columns to ``schema`` by position.

    Empty fields are read as null. The raw text of a malformed record is stored in ``CORRUPT_RECORD_COLUMN``.
    """
    read_schema = StructType.fromDDL(f"{schema}, {CORRUPT_RECORD_COLUMN} string")
    reader = _create_csv_reader(spark, len(read_schema))
    return reader.csv(
        location,
        read_schema,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        recursiveFileLookup=True,
    )


class CsvExport(SnapshotTable):
    """A CSV snapshot that is fully replaced on each run. All columns are read back as strings."""

    def _save(self, df: DataFrame, folder: str) -> None:
        write_csv(df, folder)

    def _load(self, folder: str, schema: StructType | None = None) -> DataFrame:
        columns = (
            schema.names
            if schema
            else read_header(self.spark, next(list_files(self.spark, folder)).path)
        )
        string_schema = StructType(
            [StructField(name, StringType()) for name in columns]
        )
        return _create_csv_reader(self.spark, len(columns)).csv(folder, string_schema)

    def _view_query(self) -> None:
        """Skip the catalog view, because a view cannot specify CSV options."""


def _create_csv_reader(spark: SparkSession, num_columns: int) -> DataFrameReader:
    # If unset, charToEscapeQuoteEscaping is NUL, so the parser would drop a NUL that follows a quote.
    options = {
        "multiLine": True,
        "charToEscapeQuoteEscaping": '"',
        "maxColumns": num_columns + _MAX_COLUMNS_HEADROOM,
    }
    return spark.read.options(**_CSV_OPTIONS, **options)
