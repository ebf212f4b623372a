"""Build vacancy tables with one row per vacancy, by merging job boards or by incremental upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from waymark.operators.skew import semi_join
from waymark.sources.boards import (
    BOARDS,
    GLOBAL_BOARD,
    REJECT_SCHEMA,
    Board,
    get_latest_records,
    read_vacancies,
    split_rejects,
)
from waymark.sources.catalog import Sources
from waymark.sources.scratch import scratch_scope
from waymark.sources.tables import KeyedTable, publish_tables

MERGED_FIELDS = (
    "title",
    "company",
    "location",
    "description",
    "work_mode",
    "published_at",
)

_TRACKED_FIELDS = ("title", "company", "location")
_STORED_SCHEMA = (
    "job_id bigint, title string, company string, location string, first_seen timestamp_ntz,"
    " last_seen timestamp_ntz, origin string, payload_id bigint, position int"
)


def merge_boards(
    sources: Sources, target: str, boards: Sequence[Board] = BOARDS
) -> DataFrame:
    """Publish the latest version of each board's vacancies to ``target/vacancies``.

    Boards assign IDs independently, so the composite key is ``source`` and ``job_id``. Invalid pages
    and records are written to ``target/rejected``.
    """
    sources.check("job_payloads")
    with scratch_scope(sources.spark):
        records, rejects = split_rejects(
            read_vacancies(sources["job_payloads"], boards, MERGED_FIELDS)
        )
        merged = get_latest_records(records, ["source", "job_id"]).select(
            "source", "job_id", *MERGED_FIELDS, "fetched_at"
        )
        return publish_tables(target, vacancies=merged, rejected=rejects)[0]


def upsert_vacancies(
    sources: Sources, target: str, board: Board = GLOBAL_BOARD
) -> DataFrame:
    """Upsert ``job_payloads`` into the vacancy table, initialising it from ``job_postings`` on the first run."""
    sources.check("job_postings", "job_payloads")
    store = VacancyStore(sources.spark, target, board)
    store.start_from(sources["job_postings"])
    store.merge(sources["job_payloads"])
    return store.read()


class VacancyStore:
    """Stores one board's vacancies at ``target``, with their latest values and first and last seen timestamps.

    Each stored row tracks which observation supplied its values and is ranked against new observations
    by the same ordering. Merges are therefore idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, target: str, board: Board = GLOBAL_BOARD):
        self.board = board
        self.rejected = KeyedTable(
            spark, f"{target}/rejected", REJECT_SCHEMA, ["payload_id", "position"]
        )
        self._table = KeyedTable(
            spark, f"{target}/vacancies", _STORED_SCHEMA, ["job_id"]
        )

    def read(self) -> DataFrame:
        """Return the stored vacancies.

        ``origin`` is ``kept`` (historical postings only), ``inserted`` (payloads only) or ``matched`` (both).
        """
        return self._table.read().drop("payload_id", "position")

    def start_from(self, postings: DataFrame) -> None:
        """Initialise the table from historical postings. Does nothing if the table exists."""
        if self._table.last_number() is None:
            # Nulls sort first, so a payload record takes precedence over a posting with the same timestamp.
            initial_records = postings.selectExpr(
                "*", "bigint(NULL) AS payload_id", "int(NULL) AS position"
            )
            self._table.upsert(
                _merge_observations(_to_observations(initial_records, "kept"))
            )

    def merge(self, payloads: DataFrame) -> None:
        """Upsert a batch of raw payloads, writing invalid pages and records to ``rejected``."""
        board_payloads = payloads.filter(col("source") == self.board.source)
        with scratch_scope(payloads.sparkSession):
            records, rejects = split_rejects(
                read_vacancies(board_payloads, [self.board], _TRACKED_FIELDS)
            )
            self.rejected.upsert(rejects)
            existing = semi_join(self._table.read(), records, "job_id")
            self._table.upsert(
                _merge_observations(
                    existing.unionByName(_to_observations(records, "inserted"))
                )
            )


def _to_observations(records: DataFrame, origin: str) -> DataFrame:
    timestamp_cols = (
        col("fetched_at").alias(name) for name in ("first_seen", "last_seen")
    )
    return records.select(
        "job_id",
        *_TRACKED_FIELDS,
        *timestamp_cols,
        lit(origin).alias("origin"),
        "payload_id",
        "position",
    )


def _merge_observations(observations: DataFrame) -> DataFrame:
    aggregated = observations.groupBy("job_id").agg(
        F.min("first_seen").alias("first_seen"),
        expr("if(min(origin) = max(origin), min(origin), 'matched') AS origin"),
        F.max(struct("last_seen", "payload_id", "position", *_TRACKED_FIELDS)).alias(
            "latest"
        ),
    )
    return aggregated.select("job_id", "first_seen", "origin", "latest.*")
