"""End-to-end incremental ingestion of landed pages, via CSV extracts, into the postings archive and its report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, to_date

from waymark.functions.times import month_start
from waymark.operators.selection import first_per_key
from waymark.plans.ingest.extracts import (
    LOADED_POSTING_SCHEMA,
    flatten_records,
    deduplicate_postings,
    read_extracts,
    with_cells,
)
from waymark.plans.market.demand import rank_by_vacancies, compute_vacancy_shares
from waymark.plans.market.vocabulary import Vocabulary
from waymark.sources.boards import (
    GLOBAL_BOARD,
    REJECT_SCHEMA,
    Board,
    read_elements,
    split_rejects,
    with_job_id,
)
from waymark.sources.catalog import Sources
from waymark.sources.csv_files import write_csv
from waymark.sources.files import (
    FILE_SCHEMA,
    FileVersion,
    create_folder,
    files_to_dataframe,
    list_files,
    publish_folder,
)
from waymark.sources.scratch import scratch_scope
from waymark.sources.tables import AppendLog, DailyTable, SnapshotTable
from waymark.streaming.runs import process_available_batches

# Archived rows keep their source page and position, so deduplication ranks them the same way as later records.
ARCHIVE_SCHEMA = f"{LOADED_POSTING_SCHEMA}, payload_id bigint, page_position int"


def update_vacancy_archive(
    sources: Sources, target: str, extracts: str, board: Board = GLOBAL_BOARD
) -> DataFrame:
    """Ingest newly landed pages into ``target/postings`` via CSV extracts, and publish monthly skill demand.

    The archive is seeded from ``job_postings``. Each run writes the records of new pages under ``extracts``, then
    loads every unprocessed file there, including those from other writers. Invalid pages and records go to
    ``target/rejected_pages``; unrecognized files and malformed lines go to ``target/rejected_lines``. The result, at
    ``target/skill_demand``, is the same regardless of how pages are batched or whether data is loaded twice.
    """
    sources.check("job_postings", "job_terms")
    spark = sources.spark
    archive = DailyTable(spark, f"{target}/postings", ARCHIVE_SCHEMA, "fetch_date")
    if archive.last_number() is None:
        history = sources["job_postings"].withColumn(
            "fetch_date", to_date("fetched_at")
        )
        archive.replace_days(
            deduplicate_postings(
                archive.read().unionByName(history, allowMissingColumns=True)
            )
        )
    _extract_new_pages(sources, target, extracts, board)
    with scratch_scope(spark):
        _load_new_files(archive, target, extracts)
    demand = compute_monthly_skill_demand(
        archive.read(), Vocabulary(sources["job_terms"])
    )
    return SnapshotTable(spark, f"{target}/skill_demand").replace(demand)


def compute_monthly_skill_demand(
    postings: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Count the vacancies requiring each skill per fetch month, and how many of them were first seen that month."""
    key_cols = ["job_id", "fetch_month"]
    latest = first_per_key(
        postings.withColumn("fetch_month", month_start("fetched_at")),
        key_cols,
        [desc("fetched_at")],
    )
    is_new = col("fetch_month") == F.min("fetch_month").over(
        Window.partitionBy("job_id")
    )
    classified = vocabulary.classify(latest, "skill", keep=key_cols).withColumn(
        "is_new", is_new
    )
    shares = compute_vacancy_shares(
        classified, "skills", "skill", "fetch_month", new_vacancies=col("is_new")
    )
    return shares.drop("total").withColumn(
        "demand_rank", rank_by_vacancies("fetch_month")
    )


def _extract_new_pages(
    sources: Sources, target: str, extracts: str, board: Board
) -> None:
    reject_log = AppendLog(sources.spark, f"{target}/rejected_pages", REJECT_SCHEMA)

    def extract_batch(pages: DataFrame, batch_id: int) -> None:
        # A failure between these two writes duplicates the extract on retry. This is safe as loading is idempotent.
        if not reject_log.has_commit(batch_id):
            elements = with_job_id(
                read_elements(pages, [board], verbatim=True), [board]
            )
            records, rejects = split_rejects(with_cells(elements))
            flattened = flatten_records(records, dated=True)
            publish_folder(
                sources.spark,
                extracts,
                f"{batch_id:09d}",
                lambda folder: write_csv(flattened, folder),
            )
            reject_log.append(rejects, batch_id)

    create_folder(sources.spark, extracts)
    process_available_batches(
        sources.stream("job_payloads").filter(col("source") == board.source),
        target,
        extract_batch,
    )


def _load_new_files(archive: DailyTable, target: str, extracts: str) -> None:
    spark = archive.spark
    load_log = AppendLog(spark, f"{target}/loaded_files", FILE_SCHEMA)
    reject_log = AppendLog(
        spark,
        f"{target}/rejected_lines",
        "file string, problem string, raw_text string",
    )
    new_files = files_to_dataframe(spark, list_files(spark, extracts)).join(
        load_log.read(), list(FileVersion._fields), "left_anti"
    )
    if files := [FileVersion(*row) for row in new_files.collect()]:
        records, rejects = read_extracts(spark, files)
        days = [day for (day,) in records.select("fetch_date").distinct().collect()]
        archive.replace_days(
            deduplicate_postings(records.unionByName(archive.read(days=days)))
        )
        reject_log.append(
            rejects.exceptAll(reject_log.read()), reject_log.next_number()
        )
        load_log.append(files_to_dataframe(spark, files), load_log.next_number())
