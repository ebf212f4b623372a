"""A positional inverted index over a corpus, with phrase and proximity search.

The index is a materialized postings table partitioned like the documents, so building it shuffles no text and
frequent terms cause no partition skew. A search subtracts each term's offset in the phrase from the term's
positions; the phrase starts wherever all the adjusted posting lists intersect. The posting lists of the rarest terms
are intersected first, and frequent terms are checked only at the remaining candidate positions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_or,
    broadcast,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    transform,
    when,
)

from waymark.llm.corpus import KEY_COLUMNS, select_keyed_texts, lower_ascii
from waymark.operators.skew import KeyProfile, lookup_join, semi_join
from waymark.sources.scratch import materialize

# Broadcast threshold for phrase terms, in bytes. Larger phrase tables are shuffled.
BROADCAST_PHRASE_BYTES = "spark.waymark.broadcastPhraseBytes"

_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ROW = 96
# Any non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
# Words are never empty, so the empty term is safe to use as the end-of-document sentinel.
_END_SENTINEL = ""
_NUM_RAREST_TERMS = 2


class Phrases(NamedTuple):
    """Materialized query phrases. ``terms`` has one row per word: ``phrase``, ``length``, ``offset``, ``term``."""

    terms: DataFrame
    fit_broadcast: bool

    def join(
        self, df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``df``, which may have hot keys, to a lookup table that is no larger than ``terms``."""
        if self.fit_broadcast:
            return df.join(broadcast(lookup_df), join_key, how)
        return lookup_join(df, lookup_df, [join_key], how)


def tokenize_terms(text: Column) -> Column:
    """Split a text into index terms, lowercasing ASCII letters only."""
    return transform(array_remove(split(text, _SEPARATORS), ""), lower_ascii)


def store_phrases(phrases: DataFrame) -> Phrases:
    """Materialize query phrases from rows that each hold a unique ``phrase`` id and its ``terms``."""
    length = size("terms").alias("length")
    terms = materialize(
        phrases.select("phrase", length, posexplode("terms").alias("offset", "term"))
    )
    estimated_bytes = (
        terms.agg(F.sum(octet_length("term") + _BYTES_PER_ROW)).first()[0] or 0
    )
    broadcast_threshold = int(
        phrases.sparkSession.conf.get(
            BROADCAST_PHRASE_BYTES, str(_DEFAULT_BROADCAST_BYTES)
        )
    )
    return Phrases(terms, estimated_bytes <= broadcast_threshold)


def build_index(docs: DataFrame, only_for: Phrases | None = None) -> DataFrame:
    """Materialize the postings of a corpus: ``term``, the document's ``KEY_COLUMNS`` and a zero-based ``position``.

    The full index can be reused to search for any phrase. Pass ``only_for`` to index only the terms of those phrases.
    """
    # Padded with separators, a text splits into an empty string, its words, and the empty end sentinel.
    words = split(concat(lit(" "), "text", lit(" ")), _SEPARATORS)
    tokens = (
        select_keyed_texts(docs)
        .select(*KEY_COLUMNS, posexplode(words).alias("number", "word"))
        .filter("number > 0")
    )
    postings = tokens.select(
        lower_ascii(col("word")).alias("term"),
        *KEY_COLUMNS,
        (col("number") - 1).alias("position")
    )
    if only_for is not None:
        vocabulary = (
            only_for.terms.select("term")
            .union(docs.sparkSession.range(1).select(lit(_END_SENTINEL)))
            .distinct()
        )
        postings = only_for.join(postings, vocabulary, "term")
    return materialize(postings)


def get_document_lengths(postings: DataFrame) -> DataFrame:
    """Return the ``KEY_COLUMNS`` and word count, ``n_words``, of each document in an index."""
    return (
        postings.filter(col("term") == _END_SENTINEL)
        .groupBy(*KEY_COLUMNS)
        .agg(F.max("position").cast("bigint").alias("n_words"))
    )


def find_phrases(postings: DataFrame, phrases: Phrases, slop: int = 0) -> DataFrame:
    """Return one row per phrase match: ``KEY_COLUMNS``, ``phrase``, ``start``, ``length`` and ``distance``.

    The phrase's rarest term determines ``start``. Every other term must occur within ``slop`` words of its expected
    position. ``distance`` is the largest such deviation, and is zero for an exact match.
    """
    if slop < 0:
        raise ValueError("slop cannot be negative")
    frequencies = phrases.join(postings.groupBy("term").count(), phrases.terms, "term")
    rarity_window = Window.partitionBy("phrase").orderBy("count", "offset")
    phrase_window = rarity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = frequencies.withColumns(
        {
            "rarity": row_number().over(rarity_window),
            "known": count("*").over(phrase_window),
        }
    )
    # Use a compact surrogate key for the phrase in the largest shuffle. The task that generates it also materializes it.
    ranked = ranked.withColumn("number", monotonically_increasing_id())
    ranked = ranked.withColumn("number", F.min("number").over(phrase_window))
    term_slop = when(col("rarity") == 1, 0).otherwise(slop)
    # A phrase cannot match if any of its terms is missing from the corpus.
    terms = materialize(
        ranked.filter("known = length")
        .drop("known", "count")
        .withColumn("leeway", term_slop)
    )
    shift = explode(sequence(-col("leeway"), "leeway"))
    match_keys = [*KEY_COLUMNS, "phrase", "start", "length"]

    rare_postings = phrases.join(
        postings, terms.filter(col("rarity") <= _NUM_RAREST_TERMS), "term"
    ).withColumn("shift", shift)
    aligned_postings = rare_postings.withColumn(
        "start", col("position") - col("offset") - col("shift")
    )
    # Each posting list sets one bit. For a phrase with too few terms, the unused bits are preset.
    term_mask = expr(
        "shiftleft(1, rarity - 1) | if(rarity = length, shiftleft(-1, length), 0)"
    )
    full_mask = 2**_NUM_RAREST_TERMS - 1
    start_masks = aligned_postings.groupBy(*KEY_COLUMNS, "number", "start").agg(
        bit_or(term_mask.bitwiseAND(full_mask)).alias("lists")
    )
    candidates = materialize(
        start_masks.filter(col("lists") == full_mask).drop("lists")
    )

    expected = phrases.join(candidates, terms, "number").withColumn("shift", shift)
    expected = expected.withColumn(
        "position", col("start") + col("offset") + col("shift")
    )
    # One row per document is enough to detect hot keys.
    doc_profile = KeyProfile(
        postings.filter(col("term") == _END_SENTINEL).select(*KEY_COLUMNS)
    )
    candidate_postings = semi_join(
        postings, candidates, *KEY_COLUMNS, profile=doc_profile
    )
    term_matches = expected.join(candidate_postings, [*KEY_COLUMNS, "position", "term"])
    term_distances = term_matches.groupBy(*match_keys, "offset").agg(
        F.min(F.abs("shift")).alias("distance")
    )
    matches = term_distances.groupBy(*match_keys).agg(
        count("*").alias("terms"), F.max("distance").alias("distance")
    )
    return matches.filter("terms = length").drop("terms")
