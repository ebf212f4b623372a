"""Match analyst-defined skills, roles and places in the free text of vacancies."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    get,
    greatest,
    inline_outer,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from waymark.functions.text import strip_markup, words
from waymark.operators.skew import lookup_join

# The vacancy fields to search for each kind of term.
SEARCHED_FIELDS = {
    "skill": ("title", "tags", "description"),
    "role": ("title",),
    "place": ("location",),
}
OTHER_ROLE = "Other"
UNKNOWN_PLACE = "Unknown"

MAX_BROADCAST_TERMS = 200_000

_TERM_COLUMNS = ("alias", "kind", "label", "family")


class Vocabulary:
    """A lookup table of ``alias``, ``kind``, ``label`` and ``family``. Aliases match on consecutive tokens."""

    def __init__(self, terms: DataFrame):
        self.terms = terms

    def of_kind(self, *kinds: str) -> DataFrame:
        """Return the terms of the given kinds."""
        return self.terms.filter(col("kind").isin(*kinds))

    def labels(self, kind: str) -> list[str]:
        """Return the sorted canonical labels for ``kind``, for use as vector dimensions."""
        return sorted(
            {row.label for row in self.of_kind(kind).select("label").collect()}
        )

    def join(
        self, df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join to a lookup with a few rows per term. Broadcast it if the vocabulary is small, else split hot keys."""
        if self._size.terms <= MAX_BROADCAST_TERMS:
            return df.join(broadcast(lookup), list(on), how)
        return lookup_join(df, lookup, on, how)

    def occurrences(
        self,
        texts: DataFrame,
        kinds: Sequence[str],
        margin: int = 0,
        outer: bool = False,
    ) -> DataFrame:
        """Return one row per alias match in the ``words`` array, with its ``word_number``, ``length`` and term.

        The join key is the first token of each alias, so the cost scales with text length rather than
        vocabulary size. ``words`` is sliced to a context window covering the match and ``margin`` tokens
        on either side. With ``outer``, every text has at least one row, whose term may be null.
        """
        aliases = self.of_kind(*kinds).select(
            struct(*_TERM_COLUMNS).alias("term"), words("alias").alias("alias_words")
        )
        aliases = aliases.withColumns(
            {"word": get("alias_words", 0), "length": size("alias_words")}
        )
        slice_start = col("word_number") + 1 - margin
        max_length = self._size.longest_alias or 1
        tokens = texts.select(
            "*", posexplode_outer("words").alias("word_number", "word")
        )
        tokens = tokens.withColumn(
            "words",
            F.slice("words", greatest(slice_start, lit(1)), max_length + 2 * margin),
        )
        is_match = F.slice("words", margin + 1, col("length")) == col("alias_words")
        if outer:
            matches = self.join(tokens, aliases, ["word"], "left").filter(
                is_match | expr("coalesce(word_number, 0) = 0")
            )
            matches = matches.withColumn("term", when(is_match, col("term")))
        else:
            matches = self.join(tokens, aliases, ["word"]).filter(is_match)
        return matches.select(*texts.columns, "word_number", "term.*", "length")

    def mentions(
        self,
        vacancies: DataFrame,
        fields: Mapping[str, Sequence[str]],
        keep: Sequence[str],
        outer: bool = False,
    ) -> DataFrame:
        """Return the ``occurrences`` in vacancies, with the ``keep`` columns and the source ``field``.

        ``fields`` maps each kind to the fields to search. With ``outer``, every vacancy has at least one row,
        and unmatched rows have a null ``kind``.
        """
        texts = concat(
            *map(
                _extract_field_texts,
                dict.fromkeys(name for names in fields.values() for name in names),
            )
        )
        tokenised = vacancies.select(*keep, inline_outer(texts)).select(
            *keep, "field", words("text").alias("words")
        )
        matches = self.occurrences(tokenised, list(fields), outer=outer).drop("words")
        kind_cases = (
            when((col("kind") == kind) & col("field").isin(*fields[kind]), kind)
            for kind in fields
        )
        matches = matches.withColumn("kind", coalesce(*kind_cases))
        return matches if outer else matches.filter("kind IS NOT NULL")

    def classify(
        self,
        vacancies: DataFrame,
        *kinds: str,
        keep: Sequence[str] = ("job_id",),
        fields: Mapping[str, Sequence[str]] = SEARCHED_FIELDS,
    ) -> DataFrame:
        """Group by the ``keep`` columns and aggregate the matched terms for each of ``kinds``.

        ``skill`` adds the sorted array ``skills``. ``role`` adds ``role`` and ``role_family`` from the
        earliest match in the title (the longest on ties), and the ``matched_roles`` count. ``place`` adds
        the arrays ``places`` and ``regions``, and ``located``, which pairs them. Array sizes are bounded
        by the vocabulary size.
        """

        def when_kind(kind: str, value: Column) -> Column:
            return when(col("kind") == kind, value)

        label = col("label")
        role = F.min(
            when_kind(
                "role",
                struct("word_number", -col("length"), "alias", "label", "family"),
            )
        )
        matched_places = collect_set(
            when_kind(
                "place", struct(label.alias("place"), col("family").alias("region"))
            )
        )
        default_place = struct(
            lit(UNKNOWN_PLACE).alias("place"), lit(UNKNOWN_PLACE).alias("region")
        )
        locations = when(size(matched_places) > 0, matched_places).otherwise(
            array(default_place)
        )
        aggs_by_kind = {
            "skill": [
                sort_array(collect_set(when_kind("skill", label))).alias("skills")
            ],
            "role": [
                coalesce(role["label"], lit(OTHER_ROLE)).alias("role"),
                coalesce(role["family"], lit(OTHER_ROLE)).alias("role_family"),
                size(collect_set(when_kind("role", label))).alias("matched_roles"),
            ],
            "place": [
                locations.alias("located"),
                array_distinct(locations["place"]).alias("places"),
                array_distinct(locations["region"]).alias("regions"),
            ],
        }
        mentions = self.mentions(
            vacancies, {kind: fields[kind] for kind in kinds}, keep, outer=True
        )
        return mentions.groupBy(*keep).agg(
            *(column for kind in kinds for column in aggs_by_kind[kind])
        )

    @cached_property
    def _size(self) -> Row:
        max_alias_length = F.max(size(words("alias"))).alias("longest_alias")
        return self.terms.agg(count("*").alias("terms"), max_alias_length).first()


def _extract_field_texts(field: str) -> Column:
    """Return a field's contents as an array of (``field``, ``text``) structs. Each tag is a separate element."""

    def to_struct(text: Column) -> Column:
        return struct(lit(field).alias("field"), text.alias("text"))

    if field == "tags":
        return transform(coalesce("tags", array()), to_struct)
    return array(
        to_struct(strip_markup(field) if field == "description" else col(field))
    )
