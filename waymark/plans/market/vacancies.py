"""The latest version of each vacancy, and attributes extracted from its text."""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    left,
    length,
    levenshtein,
    lit,
    max_by,
    posexplode,
    right,
    size,
    transform,
    when,
)

from waymark.functions.text import plain_form, strip_markup, words
from waymark.functions.times import month_start
from waymark.operators.selection import filter_without_pushdown
from waymark.plans.market.vocabulary import SEARCHED_FIELDS, Vocabulary
from waymark.sources.catalog import Sources


class Market:
    """Job postings and the vocabulary used to classify them by skill, role and place."""

    def __init__(self, sources: Sources):
        self.sources = sources

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a ``Market`` from the source tables in ``data_dir``."""
        return cls(Sources.in_folder(spark, data_dir))

    @property
    def postings(self) -> DataFrame:
        """Raw postings, with one row per vacancy and fetch."""
        return self.sources["job_postings"]

    @cached_property
    def vacancies(self) -> DataFrame:
        """Postings deduplicated to the latest row per vacancy."""
        return get_latest_postings(self.postings)

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The analyst-defined vocabulary from ``job_terms``."""
        return Vocabulary(self.sources["job_terms"])

    def classified(self, *kinds: str, keep: Sequence[str] = ()) -> DataFrame:
        """Classify vacancies by ``kinds`` in a single shuffle, retaining ``job_id`` and the ``keep`` columns."""
        return self.vocabulary.classify(self.vacancies, *kinds, keep=["job_id", *keep])


def get_latest_postings(postings: DataFrame) -> DataFrame:
    """Return the latest posting per ``job_id``, adding ``first_fetched_at``, ``publish_month`` and ``employer``.

    ``publish_month`` falls back to the month of the first fetch when ``published_at`` is null. ``employer`` is the
    normalised company name.
    """
    # Rows from the same fetch are duplicates, so a per-column max_by is safe and allows column pruning.
    latest_cols = (
        max_by(name, "fetched_at").alias(name)
        for name in postings.columns
        if name != "job_id"
    )
    latest = postings.groupBy("job_id").agg(
        *latest_cols, F.min("fetched_at").alias("first_fetched_at")
    )
    return latest.withColumns(
        {
            "publish_month": month_start(coalesce("published_at", "first_fetched_at")),
            "employer": plain_form("company"),
        }
    )


def extract_skill_mentions(vacancies: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per vacancy and skill, flagging which searched fields mention the skill."""
    return (
        vocabulary.mentions(vacancies, {"skill": SEARCHED_FIELDS["skill"]}, ["job_id"])
        .groupBy("job_id", col("label").alias("skill"))
        .agg(
            *(
                bool_or(col("field") == name).alias(f"in_{name}")
                for name in SEARCHED_FIELDS["skill"]
            )
        )
    )


def search(vacancies: DataFrame, keyword: str) -> DataFrame:
    """Return vacancies with ``keyword`` as a whole word in the title, description or tags, with the match count."""

    def count_matches(text: Column) -> Column:
        tokens = coalesce(words(text), array())
        return (size(tokens) - size(array_remove(tokens, keyword.lower()))).cast(
            "bigint"
        )

    match_counts = vacancies.select(
        "job_id",
        "title",
        "company",
        count_matches(
            concat_ws(" ", "title", strip_markup("description"), "tags")
        ).alias("hits"),
        (count_matches(col("title")) > 0).alias("in_title"),
    )
    return filter_without_pushdown(match_counts, col("hits") > 0)


def find_unmapped_tags(
    vacancies: DataFrame, vocabulary: Vocabulary, shortest_alias: int
) -> DataFrame:
    """Return tags that match no skill, suggesting a skill with an alias at edit distance 1 where one exists.

    Aliases shorter than ``shortest_alias`` characters are not considered, as they produce too many false positives.
    """
    tags = (
        vacancies.select(
            explode(array_distinct(transform("tags", plain_form))).alias("tag")
        )
        .dropna()
        .groupBy("tag")
        .agg(count("*").alias("vacancies"))
    )
    classified = vocabulary.classify(
        tags, "skill", keep=tags.columns, fields={"skill": ["tag"]}
    )
    unmapped = classified.filter("size(skills) = 0")

    # A single edit cannot change both halves of an alias, so a fuzzy match must share its prefix or suffix.
    def explode_blocking_keys(col_name: str) -> Column:
        key_length = lit(shortest_alias // 2)
        return posexplode(
            array(left(col_name, key_length), right(col_name, key_length))
        ).alias("side", "end")

    eligible_terms = vocabulary.of_kind("skill").filter(
        length("alias") >= shortest_alias
    )
    aliases = eligible_terms.select("alias", "label", explode_blocking_keys("alias"))
    candidates = vocabulary.join(
        unmapped.select(*tags.columns, explode_blocking_keys("tag")),
        aliases,
        ["side", "end"],
        "left",
    )
    suggestion = F.min(when(levenshtein("tag", "alias", 1) == 1, col("label")))
    return candidates.groupBy(*tags.columns).agg(suggestion.alias("suggested_skill"))
