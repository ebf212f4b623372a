"""Write CSV extracts from landed pages and load accumulated extracts into a typed table."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    explode,
    from_json,
    input_file_name,
    lit,
    map_keys,
    nullif,
    struct,
    to_date,
    to_json,
    transform_values,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from waymark.concurrency import run_concurrently
from waymark.functions.json_values import get_nested_field, restore_numbers
from waymark.functions.numbers import to_bigint
from waymark.functions.times import iso_to_utc
from waymark.operators.selection import first_per_key
from waymark.sources.boards import (
    GLOBAL_BOARD,
    Board,
    ParseResult,
    read_elements,
    split_rejects,
)
from waymark.sources.catalog import SCHEMAS, Sources
from waymark.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    CsvExport,
    read_csv,
    read_header,
)
from waymark.sources.files import (
    FileVersion,
    files_to_dataframe,
    list_files,
    escape_glob_path,
)
from waymark.sources.scratch import materialize, scratch_scope
from waymark.sources.tables import DailyTable, SnapshotTable, empty_dataframe

# Keys expected by downstream analyses. They come first in the extract when present; other keys follow, sorted by name.
STANDARD_KEYS = (
    "id",
    "url",
    "title",
    "company",
    "tags",
    "job_type",
    "work_mode",
    "published_at",
    "location",
    "salary",
    "description",
)
# Names and types of the columns that identify each record's source in a dated extract.
LINEAGE_COLUMNS = {
    "fetched_at": "timestamp_ntz",
    "payload_id": "bigint",
    "page_position": "int",
}
LOADED_POSTING_SCHEMA = SCHEMAS["job_postings"].replace(
    "url string", "fetch_date date, url string"
)

_TEXT_TYPES = dict.fromkeys(STANDARD_KEYS[1:], "string")
_DATED_EXTRACT_TYPES = LINEAGE_COLUMNS | {"id": "string"} | _TEXT_TYPES
_POSTING_TYPES = (
    {"job_id": "bigint", "fetched_at": "timestamp_ntz"}
    | _TEXT_TYPES
    | {"published_at": "timestamp_ntz"}
)


def extract_vacancies(
    sources: Sources, target: str, board: Board = GLOBAL_BOARD, dated: bool = True
) -> DataFrame:
    """Publish a board's records to ``target/extract`` as CSV with one column per key, and read them back.

    Arrays and objects are serialized as JSON, and numbers keep their source formatting. Invalid input goes to
    ``target/rejected``. A ``dated`` extract starts with ``LINEAGE_COLUMNS``, which ``load_extracts`` requires.
    """
    sources.check("job_payloads")
    elements = read_elements(
        sources["job_payloads"].filter(col("source") == board.source),
        [board],
        verbatim=True,
    )
    with scratch_scope(sources.spark):
        records, rejects = split_rejects(with_cells(elements))
        extract, _ = run_concurrently(
            sources.spark,
            lambda: CsvExport(sources.spark, f"{target}/extract").replace(
                flatten_records(records, dated)
            ),
            lambda: SnapshotTable(sources.spark, f"{target}/rejected").replace(rejects),
        )
    standardized = _with_missing_columns(
        extract.select([key for key in STANDARD_KEYS if key in extract.columns])
    )
    return standardized.select(*STANDARD_KEYS).withColumn(
        "tags", from_json("tags", "array<string>")
    )


def with_cells(elements: DataFrame) -> DataFrame:
    """Add ``cells`` (a map of each key to its string value) and JSON-encoded ``tags`` to elements read verbatim."""
    values = try_variant_get("record", "$", "map<string, string>")
    # Always encode as JSON, so that a string that only looks like an array is not parsed as one on read.
    tags = nullif(to_json(get_nested_field("record", "tags", "variant")), lit("null"))
    cells = transform_values(values, lambda _, value: restore_numbers(value))
    return elements.withColumns({"cells": cells, "tags": tags}).withColumn(
        "tags", restore_numbers(col("tags"))
    )


def flatten_records(records: DataFrame, dated: bool) -> DataFrame:
    """Flatten materialized records into one column per distinct key, with no limit on the column count."""
    found_keys = {
        key
        for (key,) in records.select(explode(map_keys("cells"))).distinct().collect()
    }
    keys = [
        key for key in STANDARD_KEYS if key in found_keys or not found_keys
    ] + sorted(found_keys.difference(STANDARD_KEYS))
    lineage_cols = list(LINEAGE_COLUMNS) if dated else []
    cell_exprs = (
        "tags" if key == "tags" else f"cells[string(X'{key.encode().hex()}')]"
        for key in keys
    )
    flattened = records.withColumnRenamed("position", "page_position").selectExpr(
        *lineage_cols, *cell_exprs
    )
    return flattened.toDF(
        *lineage_cols, *_to_unique_column_names(keys, reserved=lineage_cols)
    )


def load_extracts(sources: Sources, target: str, extracts: str) -> DataFrame:
    """Load the CSV files at ``extracts`` into ``target/postings``, overwriting only the dates they contain.

    See ``read_extracts`` for the supported formats. Records are deduplicated, and invalid records and files go to
    ``target/rejected``. Returns the full table.
    """
    spark = sources.spark
    table = DailyTable(spark, f"{target}/postings", LOADED_POSTING_SCHEMA, "fetch_date")
    with scratch_scope(spark):
        records, rejects = read_extracts(spark, list_files(spark, extracts))
        SnapshotTable(spark, f"{target}/rejected").replace(rejects)
        table.replace_days(
            deduplicate_postings(records).select(
                StructType.fromDDL(LOADED_POSTING_SCHEMA).names
            )
        )
    return table.read()


def read_extracts(spark: SparkSession, files: Iterable[FileVersion]) -> ParseResult:
    """Return typed postings with ``LINEAGE_COLUMNS``, and rejects with ``file``, ``problem`` and ``raw_text``.

    A file must either be a dated extract, which may have extra or missing keys, or have the ``job_postings``
    columns. Any other file is rejected entirely as ``foreign_header``.
    """
    paths_by_header = defaultdict(list)
    unrecognized_files = []
    for file in files:
        header = read_header(spark, file.path)
        if _is_dated_extract(header) or _POSTING_TYPES.keys() <= set(header):
            paths_by_header[header].append(escape_glob_path(file.path))
        else:
            unrecognized_files.append(file)
    dfs = [
        empty_dataframe(
            spark,
            f"{LOADED_POSTING_SCHEMA}, payload_id bigint, page_position int, raw_text string",
        ),
        files_to_dataframe(spark, unrecognized_files).selectExpr(
            "path AS file", "'foreign_header' AS problem"
        ),
        *(
            _read_files_with_header(spark, header, paths)
            for header, paths in paths_by_header.items()
        ),
    ]
    validated = materialize(
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    )
    rejects = validated.filter("problem IS NOT NULL").select(
        "file", "problem", "raw_text"
    )
    return ParseResult(
        validated.filter("problem IS NULL").drop(*rejects.columns), rejects
    )


def deduplicate_postings(postings: DataFrame) -> DataFrame:
    """Keep one row per vacancy and fetch, preferring the last page and position. Rows without lineage rank last."""
    # The hash is a deterministic tiebreaker, so every run keeps the same row.
    order_by = [
        desc_nulls_last("payload_id"),
        desc("page_position"),
        xxhash64(*_POSTING_TYPES),
    ]
    return first_per_key(postings, ["job_id", "fetched_at"], order_by)


def _is_dated_extract(header: tuple[str, ...]) -> bool:
    return header[: len(LINEAGE_COLUMNS)] == tuple(LINEAGE_COLUMNS) and "id" in header


def _with_missing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            key: lit(None).cast("string")
            for key in STANDARD_KEYS
            if key not in df.columns
        }
    )


def _read_files_with_header(
    spark: SparkSession, header: tuple[str, ...], paths: Sequence[str]
) -> DataFrame:
    """Read CSV files that share a header, setting ``problem`` on invalid records."""
    is_dated = _is_dated_extract(header)
    column_types = _DATED_EXTRACT_TYPES if is_dated else _POSTING_TYPES
    known_cols = [name for name in column_types if name in header]
    fields = [f"other_{index} string" for index in range(len(header))]
    for name in known_cols:
        fields[header.index(name)] = f"{name} {column_types[name]}"
    df = read_csv(spark, paths, ", ".join(fields)).select(
        *known_cols, CORRUPT_RECORD_COLUMN, input_file_name().alias("file")
    )
    df = _with_missing_columns(df).withColumn(
        "raw_text", coalesce(CORRUPT_RECORD_COLUMN, to_json(struct(*known_cols)))
    )
    if is_dated:
        df = df.withColumns(
            {"job_id": to_bigint(col("id")), "published_at": iso_to_utc("published_at")}
        )

    tags = from_json("tags", "array<string>")
    problem = (
        when(col(CORRUPT_RECORD_COLUMN).isNotNull(), "malformed_record").when(
            col("job_id").isNull() | col("fetched_at").isNull(), "missing_key"
        )
        # A board may send any value as tags, but tags exported from a table must be an array.
        .when(col("tags").isNotNull() & tags.isNull() & (not is_dated), "bad_tags")
    )
    raw_text = when(col("problem").isNotNull(), col("raw_text"))
    derived_cols = {
        "raw_text": raw_text,
        "tags": tags,
        "fetch_date": to_date("fetched_at"),
    }
    return (
        df.withColumn("problem", problem)
        .withColumns(derived_cols)
        .drop("id", CORRUPT_RECORD_COLUMN)
    )


def _to_unique_column_names(keys: Sequence[str], reserved: Sequence[str]) -> list[str]:
    """Convert keys to unique column names. Spark is case-insensitive, so keys differing only in case get a suffix."""
    used_names = {*STANDARD_KEYS, *reserved}
    column_names = []
    for key in keys:
        candidates = (key if suffix == 1 else f"{key}_{suffix}" for suffix in count(1))
        column_name = (
            key
            if key in STANDARD_KEYS
            else next(name for name in candidates if name.lower() not in used_names)
        )
        used_names.add(column_name.lower())
        column_names.append(column_name)
    return column_names
