"""Parse job-board response pages using each board's schema."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    posexplode_outer,
    schema_of_variant,
    to_json,
    try_variant_get,
    when,
)

from waymark.functions.json_values import (
    is_object,
    get_nested_field,
    get_object_field,
    parse_object,
    protect_numbers,
    restore_numbers,
)
from waymark.functions.numbers import to_bigint
from waymark.functions.times import iso_to_utc
from waymark.operators.selection import first_per_key
from waymark.sources.scratch import materialize

VACANCY_FIELDS = (
    "title",
    "company",
    "location",
    "description",
    "work_mode",
    "published_at",
    "tags",
)
# Sentinel position used when an entire page is rejected.
WHOLE_PAGE_POSITION = -1
REJECT_SCHEMA = "payload_id bigint, source string, fetched_at timestamp_ntz, position int, problem string, raw_text string"


@dataclass(frozen=True)
class Board:
    """The schema of one board's pages.

    ``list_key`` is the top-level key of the array of records. ``fields`` maps ``job_id``, and any of
    ``VACANCY_FIELDS``, to a dotted path inside a record; unmapped fields are null.
    """

    source: str
    list_key: str
    fields: Mapping[str, str]

    def __post_init__(self):
        if "job_id" not in self.fields or self.fields.keys() - {
            "job_id",
            *VACANCY_FIELDS,
        }:
            raise ValueError(
                f"{self.source} must map job_id, and may map only {', '.join(VACANCY_FIELDS)}"
            )


GLOBAL_BOARD = Board(
    "global_board", "jobs", {"job_id": "id"} | {name: name for name in VACANCY_FIELDS}
)
REGIONAL_BOARD = Board(
    "regional_board",
    "results",
    {
        "job_id": "ref",
        "title": "headline",
        "company": "employer.name",
        "location": "place.country",
        "description": "summary",
        "published_at": "created",
    },
)
BOARDS = (GLOBAL_BOARD, REGIONAL_BOARD)


class ParseResult(NamedTuple):
    """Parsed pages split into valid ``records`` and ``rejects``. The rejects follow ``REJECT_SCHEMA``."""

    records: DataFrame
    rejects: DataFrame


def read_pages(
    payloads: DataFrame, boards: Sequence[Board] = BOARDS, verbatim: bool = False
) -> DataFrame:
    """Add each page's parse status as ``verdict`` and, if that is ``ok``, its ``records`` as variants.

    Pages from unknown sources fall back to the first board's schema. With ``verbatim``, ``protect_numbers``
    is applied before parsing.
    """
    records = _case_by_board(
        boards, lambda board: get_object_field("page", board.list_key)
    )
    parse_status = (
        when(col("records").isNotNull(), "ok")
        .when(is_object("page"), "no_job_list")
        .when(col("body").rlike(r"[^ \t\r\n]"), "not_object")
        .otherwise("empty")
    )
    parsed = payloads.withColumn(
        "page", protect_numbers(col("body")) if verbatim else col("body")
    )
    parsed = parsed.withColumn(
        "page", parse_object("page", lists=[board.list_key for board in boards])
    )
    return (
        parsed.withColumn("records", records)
        .withColumn("verdict", parse_status)
        .drop("page")
    )


def read_elements(
    payloads: DataFrame, boards: Sequence[Board] = BOARDS, verbatim: bool = False
) -> DataFrame:
    """Explode pages into one row per array element, plus one row per invalid page.

    ``problem`` is null if and only if ``record`` is a JSON object. ``raw_text`` is the body of an invalid page.
    """
    is_known_source = col("source").isin(*(board.source for board in boards))
    pages = read_pages(payloads, boards, verbatim).select(
        "payload_id",
        "source",
        "fetched_at",
        when(~is_known_source, "unknown_source")
        .when(col("verdict") != "ok", col("verdict"))
        .alias("problem"),
        when(~is_known_source | (col("verdict") != "ok"), col("body")).alias(
            "raw_text"
        ),
        when(is_known_source, col("records")).alias("records"),
    )
    elements = pages.select(
        "*", posexplode_outer("records").alias("position", "record")
    ).drop("records")
    is_record = try_variant_get("record", "$", "struct<_: string>").isNotNull()
    return elements.filter("problem IS NOT NULL OR position IS NOT NULL").withColumns(
        {
            "position": coalesce("position", lit(WHOLE_PAGE_POSITION)),
            "problem": coalesce("problem", when(~is_record, "not_a_record")),
        }
    )


def parse_record_id(record: Column, boards: Sequence[Board] = BOARDS) -> Column:
    """Parse a record's id, quoted or unquoted, as a 64-bit integer. Return null if it is invalid."""
    raw_id = _extract_mapped_field(record, boards, "job_id", "variant")
    id_string = restore_numbers(raw_id.cast("string"))
    return when(
        schema_of_variant(raw_id).isin("BIGINT", "STRING"), to_bigint(id_string)
    )


def with_job_id(elements: DataFrame, boards: Sequence[Board] = BOARDS) -> DataFrame:
    """Add each element's ``job_id``, flagging records without a valid id as ``bad_id``."""
    with_ids = elements.withColumn("job_id", parse_record_id(col("record"), boards))
    return with_ids.withColumn(
        "problem", coalesce("problem", when(col("job_id").isNull(), "bad_id"))
    )


def read_vacancies(
    payloads: DataFrame,
    boards: Sequence[Board] = BOARDS,
    fields: Sequence[str] = VACANCY_FIELDS,
) -> DataFrame:
    """Extend ``read_elements`` with ``job_id`` and the typed ``fields``. Flag missing or invalid ids as ``bad_id``."""
    record = col("record")
    field_cols = {
        name: _extract_mapped_field(
            record, boards, name, "array<string>" if name == "tags" else "string"
        )
        for name in fields
    }
    vacancies = with_job_id(read_elements(payloads, boards), boards).withColumns(
        field_cols
    )
    return (
        vacancies.withColumn("published_at", iso_to_utc("published_at"))
        if "published_at" in fields
        else vacancies
    )


def split_rejects(elements: DataFrame) -> ParseResult:
    """Split elements into valid records and rejects, materializing them so that pages are parsed only once."""
    raw_text = when(
        col("problem").isNotNull(),
        coalesce("raw_text", restore_numbers(to_json("record"))),
    )
    materialized = materialize(elements.withColumn("raw_text", raw_text).drop("record"))
    return ParseResult(
        records=materialized.filter("problem IS NULL").drop("problem", "raw_text"),
        rejects=materialized.filter("problem IS NOT NULL").select(
            "payload_id", "source", "fetched_at", "position", "problem", "raw_text"
        ),
    )


def get_latest_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record per key by fetch time, breaking ties by ``payload_id`` and then ``position``."""
    return first_per_key(
        records, keys, [desc("fetched_at"), desc("payload_id"), desc("position")]
    )


def get_latest_board_records(
    payloads: DataFrame, boards: Sequence[Board] = BOARDS
) -> DataFrame:
    """Return the latest valid record per ``source`` and ``job_id``, for analyses that do not need the rejects."""
    valid_records = read_vacancies(payloads, boards).filter("problem IS NULL")
    return get_latest_records(valid_records, ["source", "job_id"]).select(
        "source", "job_id", *VACANCY_FIELDS
    )


def _extract_mapped_field(
    record: Column, boards: Sequence[Board], name: str, data_type: str
) -> Column:
    def extract_for_board(board: Board) -> Column:
        path = board.fields.get(name)
        return (
            get_nested_field(record, path, data_type)
            if path
            else lit(None).cast(data_type)
        )

    return _case_by_board(boards, extract_for_board)


def _case_by_board(
    boards: Sequence[Board], build_expr: Callable[[Board], Column]
) -> Column:
    case_expr = build_expr(boards[0])
    for board in boards[1:]:
        case_expr = when(col("source") == board.source, build_expr(board)).otherwise(
            case_expr
        )
    return case_expr
