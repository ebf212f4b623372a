"""Discover out-of-vocabulary skills from the contexts in which known skills occur.

A phrase's context is the two tokens before it and the one after, as in "work with _ |", where the bar marks the
end of a clause. A context's reliability is the fraction of its phrases that are known skills. An unknown phrase
that occurs often in reliable contexts, and rarely elsewhere, is likely to be a skill.

Phrases of any length are extracted, but only from the contexts of known skills. Only candidates with enough
reliable contexts are then counted across the full corpus.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
)

from waymark.functions.text import CLAUSE_END, tokenize_clauses
from waymark.operators.skew import lookup_join
from waymark.plans.market.vocabulary import Vocabulary
from waymark.sources.scratch import materialize

# Pseudocount of non-skill phrases added to each context, so that a chance match does not make it reliable.
_RELIABILITY_SMOOTHING = 2
_CONTEXT_COLUMNS = ["before", "after"]


def discover_skills(
    vacancies: DataFrame, vocabulary: Vocabulary, min_score: float, min_contexts: int
) -> DataFrame:
    """Return unknown phrases that are used like skills, as candidates for an analyst to add to the vocabulary.

    ``score`` is the mean context reliability over all occurrences of a ``term``. ``contexts`` counts the contexts
    with reliability of at least ``min_score``, and ``best_context`` is the most reliable one. ``vacancies``,
    ``companies`` and ``first_month`` describe the demand for the term.
    """
    metadata_cols = ["job_id", "employer", "publish_month"]
    tokens = array_prepend(tokenize_clauses("description"), CLAUSE_END).alias("words")
    document_id = monotonically_increasing_id().alias("text_number")
    vacancies = materialize(
        vacancies.select(*metadata_cols, "title", "tags", tokens, document_id)
    )
    documents = vacancies.select("text_number", "words")
    skill_contexts = materialize(_count_skill_contexts(documents, vocabulary))
    context_terms = materialize(_count_context_terms(documents, skill_contexts))
    reliability = (col("skill_uses") / (col("phrases") + _RELIABILITY_SMOOTHING)).alias(
        "reliability"
    )
    phrase_counts = context_terms.groupBy(_CONTEXT_COLUMNS).agg(
        F.sum("count").alias("phrases")
    )
    context_scores = phrase_counts.join(skill_contexts, _CONTEXT_COLUMNS).select(
        *_CONTEXT_COLUMNS, reliability
    )
    unknown_terms = vocabulary.join(
        context_terms,
        vocabulary.terms.selectExpr("alias AS term"),
        ["term"],
        "left_anti",
    )
    context_label = concat_ws(" _ ", *_CONTEXT_COLUMNS).alias("context")
    candidates = materialize(
        lookup_join(unknown_terms, context_scores, _CONTEXT_COLUMNS, "inner")
        .groupBy("term")
        .agg(
            expr("sum(count * reliability) AS support"),
            count_if(col("reliability") >= min_score).alias("contexts"),
            F.max(struct("reliability", context_label))["context"].alias(
                "best_context"
            ),
        )
        .filter(col("contexts") >= min_contexts)
    )

    candidate_vocabulary = Vocabulary(
        candidates.selectExpr(
            "term AS alias", "'skill' AS kind", "term AS label", "'new' AS family"
        )
    )
    term_counts = (
        candidate_vocabulary.occurrences(documents, ["skill"])
        .groupBy(col("alias").alias("term"))
        .count()
    )
    scored_terms = candidates.join(term_counts, "term").withColumn(
        "score", expr("round(support / count, 6)")
    )
    demand = (
        candidate_vocabulary.classify(
            vacancies.withColumn("description", array_join("words", " ")),
            "skill",
            keep=metadata_cols,
        )
        .withColumn("term", explode("skills"))
        .groupBy("term")
        .agg(
            count("*").alias("vacancies"),
            count_distinct("employer").alias("companies"),
            F.min("publish_month").alias("first_month"),
        )
    )
    accepted_terms = scored_terms.filter(col("score") >= min_score)
    return accepted_terms.select("term", "score", "contexts", "best_context").join(
        demand, "term"
    )


def _count_skill_contexts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count known skill occurrences per context as ``skill_uses``, keeping the longest alias at each position."""
    matches = vocabulary.occurrences(documents, ["skill"], margin=2)
    left_context = array_join(F.slice("words", 1, 2), " ").alias("before")
    right_context = get("words", col("length") + 2).alias("after")
    longest_matches = matches.groupBy("text_number", "word_number").agg(
        max_by(struct(left_context, right_context), "length").alias("use")
    )
    return (
        longest_matches.select("use.*")
        .groupBy(_CONTEXT_COLUMNS)
        .agg(count("*").alias("skill_uses"))
    )


def _count_context_terms(documents: DataFrame, contexts: DataFrame) -> DataFrame:
    """Count each ``term`` per context. Every matching right-context token in a clause ends a separate term."""
    right_contexts = materialize(
        contexts.groupBy("before").agg(collect_set("after").alias("closers"))
    )
    # Extract each clause with its left context and end marker, so a row holds only the tokens a phrase can span.
    clauses = regexp_extract_all(
        array_join("words", " "), lit(r"(?<!\S)(?=(\S++ \| [^|]++\|))"), 1
    )
    start_positions = (
        documents.select(explode(clauses).alias("clause"))
        .select(split("clause", " ").alias("words"))
        .select("words", explode(sequence(lit(2), size("words") - 2)).alias("start"))
        .withColumn(
            "before", expr("concat_ws(' ', words[start - 2], words[start - 1])")
        )
    )
    lengths_sql = "filter(sequence(1, size(words) - start - 1), n -> array_contains(closers, words[start + n]))"
    phrase_sql = "struct(array_join(slice(words, start + 1, n), ' ') AS term, words[start + n] AS after)"
    phrases = inline(expr(f"transform({lengths_sql}, n -> {phrase_sql})"))
    return (
        lookup_join(start_positions, right_contexts, ["before"], "inner")
        .select("before", phrases)
        .groupBy("term", *_CONTEXT_COLUMNS)
        .count()
    )
