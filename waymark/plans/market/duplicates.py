"""Detect duplicate listings of the same opening, which would otherwise inflate demand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    lit,
    nullif,
    struct,
    substring_index,
    when,
)

from waymark.functions.text import plain_form
from waymark.functions.times import days
from waymark.operators.graphs import group_by_shared_values
from waymark.operators.temporal import locate_among_events
from waymark.sources.scratch import materialize


def group_reposts(vacancies: DataFrame) -> DataFrame:
    """Group vacancies into connected components, linked by URL or by company, title and location."""
    opening_key = concat(
        col("employer"), lit("|"), plain_form("title"), lit("|"), plain_form("location")
    )
    match_keys = vacancies.select(
        "job_id",
        nullif(substring_index("url", "?", 1), lit("")).alias("address"),
        opening_key.alias("opening"),
    )
    return group_by_shared_values(
        materialize(match_keys), "job_id", ["address", "opening"]
    )


def find_cross_board_duplicates(
    vacancies: DataFrame, source: str, other_source: str, within_days: int
) -> DataFrame:
    """Find ``source`` vacancies published on ``other_source`` with the same company and title within ``within_days``.

    Returns ``job_id``, the ``other_job_id`` published closest in time (lowest ID on ties), and the number of
    ``matches``. To avoid a many-to-many join on an agency's identical postings, each vacancy makes three as-of
    lookups against the other board: at its publication time and at both bounds of its window.
    """
    opening_key = concat(plain_form("company"), lit("|"), plain_form("title")).alias(
        "opening"
    )
    openings = materialize(
        vacancies.select("source", "job_id", "published_at", opening_key)
    ).dropna()
    candidates = (
        openings.filter(col("source") == other_source)
        .groupBy("opening", col("published_at").alias("other_at"))
        .agg(F.min("job_id").alias("other_job_id"), count("*").alias("copies"))
    )
    offset_sign = col("side")
    probes = openings.filter(col("source") == source).withColumn(
        "side", explode(lit([-1, 0, 1]))
    )
    probes = probes.withColumn(
        "look_at", col("published_at") + days(within_days) * offset_sign
    ).drop("source")
    probe_results = locate_among_events(
        probes,
        candidates,
        ["opening"],
        "look_at",
        "other_at",
        ties_precede=offset_sign >= 0,
        weight="copies",
        profile=openings,
    )

    def build_match_sort_key(neighbour: str) -> Column:
        distance = F.abs(col(f"{neighbour}.other_at") - col("published_at")).alias(
            "distance"
        )
        return when(
            (offset_sign == 0) & col(neighbour).isNotNull(),
            struct(distance, f"{neighbour}.other_job_id"),
        )

    matched = probe_results.groupBy("job_id").agg(
        F.min(
            least(build_match_sort_key("preceding"), build_match_sort_key("following"))
        )["other_job_id"].alias("other_job_id"),
        F.sum(offset_sign * col("events_before")).alias("matches"),
    )
    return matched.filter("matches > 0")


def with_opening_ids(
    vacancies: DataFrame, source: str, other_source: str, within_days: int
) -> DataFrame:
    """Add ``opening_source`` and ``opening_id``, which identify each vacancy's canonical listing.

    A ``source`` vacancy matched by ``find_cross_board_duplicates`` references its match and is flagged ``is_copy``.
    All other vacancies reference themselves. The input is read twice.
    """
    duplicates = find_cross_board_duplicates(
        vacancies, source, other_source, within_days
    ).withColumn("source", lit(source))
    is_duplicate = col("other_job_id").isNotNull()
    return vacancies.join(duplicates, ["source", "job_id"], "left").select(
        *vacancies.columns,
        when(is_duplicate, other_source)
        .otherwise(col("source"))
        .alias("opening_source"),
        coalesce("other_job_id", "job_id").alias("opening_id"),
        is_duplicate.alias("is_copy"),
    )
