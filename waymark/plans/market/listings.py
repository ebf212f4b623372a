"""Track listing periods and vacancy turnover between fetches.

Postings are first deduplicated to one row per vacancy and fetch date. Each vacancy's window partition, like
the fetch calendar, therefore has at most one row per day, regardless of table size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lag,
    lead,
    max_by,
    posexplode,
    row_number,
    sha2,
    sort_array,
    struct,
    to_date,
    to_json,
    unhex,
    when,
)

# A vacancy counts as edited if any of these fields changes.
TRACKED_FIELDS = ("title", "company", "location", "salary", "description", "tags")


def compute_listing_periods(postings: DataFrame) -> DataFrame:
    """Return each vacancy's periods of consecutive fetch dates, and the first fetch date it was absent after each."""
    dates_by_vacancy = postings.groupBy("job_id").agg(
        collect_set(to_date("fetched_at")).alias("days")
    )
    daily_listings = dates_by_vacancy.select(
        "job_id", posexplode(sort_array("days")).alias("listing_number", "fetch_date")
    )
    periods = (
        daily_listings.join(broadcast(_build_fetch_calendar(postings)), "fetch_date")
        .groupBy(
            "job_id",
            (col("fetch_number") - col("listing_number")).alias("fetches_missed"),
        )
        .agg(
            F.min("fetch_date").alias("first_listed"),
            F.max("fetch_date").alias("last_listed"),
            max_by("next_fetch_date", "fetch_date").alias("gone_on"),
            count("*").cast("int").alias("fetch_days"),
        )
    )
    period_number = row_number().over(
        Window.partitionBy("job_id").orderBy("first_listed")
    )
    return periods.select(
        "job_id",
        period_number.alias("spell_number"),
        "first_listed",
        "last_listed",
        "gone_on",
        "fetch_days",
    )


def compute_daily_turnover(postings: DataFrame) -> DataFrame:
    """Count the vacancies listed on each fetch date, and those new, relisted, dropped or edited since the previous one."""
    # Comparing digests keeps the descriptions out of the shuffle.
    digest = unhex(sha2(to_json(struct(*TRACKED_FIELDS)), 256))
    snapshots = postings.groupBy(
        "job_id", to_date("fetched_at").alias("fetch_date")
    ).agg(max_by(digest, "fetched_at").alias("digest"))
    previous_listing = lag(struct("fetch_date", "digest")).over(
        Window.partitionBy("job_id").orderBy("fetch_date")
    )
    transitions = (
        snapshots.withColumn("last", previous_listing)
        .groupBy("fetch_date", col("last.fetch_date").alias("last_listed"))
        .agg(
            count("*").alias("vacancies"),
            count_if(col("digest") != col("last.digest")).alias("changed"),
        )
    )
    # The group with the latest last_listed holds the retained vacancies, provided that is the previous fetch date.
    daily_counts = transitions.groupBy("fetch_date").agg(
        F.sum("vacancies").alias("listed"),
        expr("sum(if(last_listed IS NULL, vacancies, 0)) AS appeared"),
        F.max(struct("last_listed", "vacancies", "changed")).alias("freshest"),
    )
    date_window = Window.orderBy("fetch_date")
    retained = when(
        col("freshest.last_listed") == lag("fetch_date").over(date_window),
        col("freshest"),
    )
    previous_count = lag("listed", default=0).over(date_window)
    return daily_counts.withColumns(
        {"stayed": retained, "listed_before": previous_count}
    ).selectExpr(
        "fetch_date",
        "listed",
        "appeared",
        "listed - appeared - coalesce(stayed.vacancies, 0) AS returned",
        "listed_before - coalesce(stayed.vacancies, 0) AS dropped",
        "coalesce(stayed.changed, 0) AS edited",
    )


def _build_fetch_calendar(postings: DataFrame) -> DataFrame:
    date_window = Window.orderBy("fetch_date")
    fetch_dates = postings.select(to_date("fetched_at").alias("fetch_date")).distinct()
    return fetch_dates.withColumns(
        {
            "fetch_number": row_number().over(date_window),
            "next_fetch_date": lead("fetch_date").over(date_window),
        }
    )
