"""Demand trends and forecasts. Window functions run on aggregated data, with one row per period and label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    collect_set,
    date_add,
    explode,
    lag,
    lit,
    max_by,
    regr_slope,
    to_date,
    try_divide,
    unix_date,
    when,
)

from waymark.plans.market.demand import rank_by_vacancies, compute_vacancy_shares


def compute_monthly_skill_shares(vacancies: DataFrame) -> DataFrame:
    """Compute each skill's monthly share of new vacancies and its month-over-month growth."""
    shares = compute_vacancy_shares(
        vacancies, "skills", "skill", "publish_month", zeros=True
    ).drop("total")
    return shares.withColumn(
        "previous_share", _previous_month_value("share", "skill")
    ).withColumns(
        {
            "growth": try_divide("share", "previous_share"),
            "demand_rank": rank_by_vacancies("publish_month"),
        }
    )


def count_monthly_role_places(vacancies: DataFrame) -> DataFrame:
    """Count vacancies by month, role and place, and add the previous month's count."""
    shares = compute_vacancy_shares(
        vacancies, "places", "place", "publish_month", "role"
    ).drop("total")
    return shares.withColumn(
        "previous_vacancies",
        coalesce(_previous_month_value("vacancies", "role", "place"), lit(0)),
    )


def forecast_skill_shares(
    vacancies: DataFrame, postings: DataFrame, days_ahead: Sequence[int]
) -> DataFrame:
    """Forecast each skill's share of listed vacancies using least-squares linear regression over fetch dates."""
    dates_by_vacancy = postings.groupBy("job_id").agg(
        collect_set(to_date("fetched_at")).alias("days")
    )
    daily_listings = vacancies.join(dates_by_vacancy, "job_id").withColumn(
        "day", explode("days")
    )
    day_number = unix_date("day")
    trend_lines = (
        compute_vacancy_shares(daily_listings, "skills", "skill", "day", zeros=True)
        .groupBy("skill")
        .agg(
            coalesce(regr_slope("share", day_number), lit(0.0)).alias("slope"),
            avg(day_number).alias("mean_day"),
            avg("share").alias("mean_share"),
            F.max("day").alias("last_day"),
            max_by("share", "day").alias("latest_share"),
        )
    )
    forecast_dates = explode(
        array(*(date_add("last_day", days) for days in days_ahead))
    )
    return trend_lines.withColumn("forecast_date", forecast_dates).selectExpr(
        "skill",
        "forecast_date",
        "least(1, greatest(0, mean_share + slope * (unix_date(forecast_date) - mean_day))) AS forecast_share",
        "latest_share",
    )


def _previous_month_value(value_col: str, *partition_cols: str) -> Column:
    """Return the value for the previous calendar month, or null if the partition has no row for that month."""
    month_window = Window.partitionBy(*partition_cols).orderBy("publish_month")
    return when(
        lag("publish_month").over(month_window) == add_months("publish_month", -1),
        lag(value_col).over(month_window),
    )
