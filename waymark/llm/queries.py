"""Queries that run each corpus operator on a full table and return one summary row per document, page or chunk."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from waymark.llm.corpus import text_or_empty, join_document_results
from waymark.llm.decontamination import find_contamination
from waymark.llm.html_extraction import extract_main_text
from waymark.llm.minhash import MinHash
from waymark.llm.near_duplicates import find_near_duplicates
from waymark.llm.packing import pack_documents
from waymark.llm.pii import BASE_PII_KINDS, find_personal_data
from waymark.llm.quality import evaluate_quality
from waymark.llm.repeats import find_repeats
from waymark.llm.sharding import (
    assign_shards,
    build_uniform_tree,
    compute_shard_number,
    stored_size,
)
from waymark.llm.token_counts import count_tokens
from waymark.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rules_df

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_default_tokenizer_path() -> str:
    """Return the path to ``TOKENIZER_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a tokenizer's path, or set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, build_rules_df(spark, URL_RULES)).drop("url")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def repeated_bytes(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Count each document's bytes in long duplicate substrings, and hash the bytes left after removing them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # Hash before the join to avoid shuffling texts that have no duplicate substrings.
    docs = docs.withColumns(
        {"n_bytes": _text_byte_length(), "whole_sha256": sha2(text_or_empty(), 256)}
    )

    def build_summary_columns(result: Column) -> dict[str, Column]:
        return {
            "n_removed": coalesce(col("n_bytes") - result.n_kept, lit(0)),
            "n_spans": coalesce(result.n_spans, lit(0)).cast("bigint"),
            "kept_sha256": coalesce(result.sha256, "whole_sha256"),
        }

    repeats = find_repeats(docs, min_bytes).withColumns(
        {
            "n_kept": octet_length("kept"),
            "n_spans": size("spans"),
            "sha256": sha2("kept", 256),
        }
    )
    return join_document_results(
        docs, repeats.drop("spans", "kept"), build_summary_columns
    ).drop("text", "whole_sha256")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, whether it passes, and which rules it fails."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id",
        *metrics,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed"),
    )


def shard_slots(spark: SparkSession, data_dir: str, num_shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, and the shard it would get if one more shard were added."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = compute_shard_number(
        col("doc_id"), build_uniform_tree(num_shards + 1)
    )
    return assign_shards(docs, build_uniform_tree(num_shards)).withColumn(
        "grown_shard", shard_after_resize
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and hash the ids of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_totals(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return each document's token count, whether it exceeds ``limit``, and how many characters fit the limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path or get_default_tokenizer_path(),
        [limit],
    )
    return counts.select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        col("fitting_chars")[0].alias("fitting_chars"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII in each document: counts and a hash for the base kinds, and the spans of all kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, tokenizer_path or get_default_tokenizer_path(), END_OF_DOCUMENT_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _text_byte_length() -> Column:
    return octet_length(text_or_empty()).cast("bigint")
