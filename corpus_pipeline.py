"""From raw documents to training sequences: quality rules, near-deduplication, decontamination, redaction, packing.

Each stage takes a SparkSession, the previous stage's output DataFrame, and the input data directory. All stages except
the last preserve the input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from waymark.llm.decontamination import drop_contaminated
from waymark.llm.near_duplicates import drop_near_duplicates
from waymark.llm.packing import pack_documents
from waymark.llm.pii import redact_personal_data
from waymark.llm.quality import drop_low_quality
from waymark.llm.queries import (
    END_OF_DOCUMENT_ID,
    get_default_tokenizer_path,
    read_table,
)
from waymark.session import build_session
from waymark.sources.scratch import new_scratch_folder, scratch_scope
from waymark.sources.tables import SnapshotTable


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% overlap of five-word shingles), keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars`` if present. All rows are kept, and null text stays null."""
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning each chunk with its token IDs and their checksum."""
    return pack_documents(
        docs, get_default_tokenizer_path(), END_OF_DOCUMENT_ID
    ).withColumn("ids_crc32", crc32("ids"))


PIPELINE_STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, writing each stage's output as Parquet for the next stage to read.

    If ``target`` is set, outputs are persisted under ``<target>/<stage_name>``, and an interrupted run resumes after
    the last completed stage.
    """
    target = target or new_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in PIPELINE_STAGES:
        output_table = SnapshotTable(spark, f"{target}/{stage_name}")
        if not output_table.commits():
            with scratch_scope(spark):
                output_table.replace(stage_fn(spark, docs, sf_dir))
        docs = output_table.read()
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--target", required=True, help="where to keep the result of each stage"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data, options.target)
