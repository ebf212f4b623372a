"""Detect benchmark contamination by searching a positional index of the corpus for benchmark n-grams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    transform,
    unhex,
    when,
)

from waymark.llm.corpus import (
    KEY_COLUMNS,
    let,
    text_or_empty,
    join_document_results,
    exclude_documents,
)
from waymark.llm.phrase_index import (
    Phrases,
    build_index,
    get_document_lengths,
    find_phrases,
    store_phrases,
    tokenize_terms,
)
from waymark.operators.skew import lookup_join
from waymark.sources.scratch import materialize


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` to each document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Each item is split into n-grams of ``window`` words; a shorter
    item yields one n-gram, and an item with no words yields none. ``n_hit`` counts the words covered by any match, and
    ``item_ids`` lists the matched items as sorted strings. ``slop`` allows matched words to be displaced by up to that
    many positions. ``postings`` is an optional prebuilt index of ``docs`` from ``build_index``.

    Null text has no words. Duplicate documents get the same result, and duplicate items count once. An item with a
    null id contributes to ``n_hit`` but is omitted from ``item_ids``.
    """
    ngrams_df, phrases = _build_benchmark_phrases(benchmark, window)
    if postings is None:
        postings = build_index(docs, only_for=phrases)

    matches_df = materialize(find_phrases(postings, phrases, slop))
    item_matches_df = lookup_join(matches_df, ngrams_df, ["phrase"], "inner")
    # Both arrays are bounded: spans by the document length, and item_ids by the benchmark size.
    hits_df = item_matches_df.groupBy(*KEY_COLUMNS).agg(
        collect_set(sequence("start", col("start") + col("length") - 1)).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    hit_positions = F.filter(
        array_distinct(flatten("spans")),
        lambda position: position.between(0, col("n_words") - 1),
    )
    results_df = (
        get_document_lengths(postings)
        .join(hits_df, KEY_COLUMNS, "left")
        .withColumn("n_hit", array_size(hit_positions))
    )

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "n_words": result.n_words,
            "n_hit": coalesce(result.n_hit, lit(0)).cast("bigint"),
            "item_ids": coalesce(result.item_ids, array()),
            "contaminated": result.n_hit.isNotNull(),
        }

    return join_document_results(docs, results_df.drop("spans"), build_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, preserving the input schema."""
    _, phrases = _build_benchmark_phrases(benchmark, window)
    return exclude_documents(
        docs, find_phrases(build_index(docs, only_for=phrases), phrases, slop)
    )


def _build_benchmark_phrases(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, Phrases]:
    """Return the ``phrase`` and ``item_id`` of every benchmark n-gram, and the distinct n-grams as ``Phrases``."""
    if window < 1:
        raise ValueError("A window needs at least one word")

    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window + 1, lit(1)))
        return when(
            size(words) > 0,
            transform(starts, lambda start: F.slice(words, start, window)),
        )

    terms = explode(let(tokenize_terms(text_or_empty()), build_ngrams)).alias("terms")
    ngrams_df = benchmark.select(col("item_id").cast("string"), terms)
    ngrams_df = materialize(
        ngrams_df.withColumn("phrase", unhex(md5(array_join("terms", " "))))
    )
    return ngrams_df.select("phrase", "item_id").distinct(), store_phrases(
        ngrams_df.select("phrase", "terms").distinct()
    )
