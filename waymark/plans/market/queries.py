"""Job market queries over a folder of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from waymark.plans.market import (
    combinations,
    demand,
    duplicates,
    listings,
    report,
    salaries,
    trends,
    vacancies,
)
from waymark.plans.market.vacancies import Market
from waymark.sources.boards import (
    GLOBAL_BOARD,
    REGIONAL_BOARD,
    get_latest_board_records,
)
from waymark.sources.catalog import Sources
from waymark.sources.scratch import materialize, new_scratch_folder


def vacancy_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's rankings of skills, roles, places and regions from the raw payloads."""
    return report.publish_market_report(
        Sources.in_folder(spark, data_dir), new_scratch_folder(spark)
    )


def vacancy_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each vacancy's canonical skills and whether they appear in the title, tags or description."""
    market = Market.in_folder(spark, data_dir)
    return vacancies.extract_skill_mentions(market.vacancies, market.vocabulary)


def vacancy_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each vacancy's free-text title to one canonical role."""
    return Market.in_folder(spark, data_dir).classified("role", keep=["title"])


def vacancy_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each vacancy's free-text location to canonical countries or areas and their regions."""
    return (
        Market.in_folder(spark, data_dir)
        .classified("place")
        .select("job_id", inline("located"))
    )


def vacancy_keyword_search(
    spark: SparkSession, data_dir: str, keyword: str = "data"
) -> DataFrame:
    """Find vacancies that mention a keyword, reproducing the job board's search on stored postings."""
    return vacancies.search(Market.in_folder(spark, data_dir).vacancies, keyword)


def unmapped_tags(
    spark: SparkSession, data_dir: str, min_alias_length: int = 4
) -> DataFrame:
    """List tags missing from the skill vocabulary by frequency, with suggestions for likely misspellings."""
    market = Market.in_folder(spark, data_dir)
    return vacancies.find_unmapped_tags(
        market.vacancies, market.vocabulary, min_alias_length
    )


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank skills by vacancy count."""
    market = Market.in_folder(spark, data_dir)
    return demand.rank_skills(market.classified("skill"), market.vocabulary)


def role_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare roles by the number of vacancies and hiring companies."""
    return demand.rank_roles(
        Market.in_folder(spark, data_dir).classified("role", keep=["employer"])
    )


def region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and fully remote vacancies per region."""
    return demand.count_vacancies_by_region(
        Market.in_folder(spark, data_dir).classified("place", keep=["work_mode"])
    )


def top_skills_by_role_region(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the top skills by vacancy count for each role and region."""
    return demand.get_top_skills(
        Market.in_folder(spark, data_dir).classified("skill", "role", "place"), top
    )


def demand_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's cube of distinct vacancy counts by skill, role and place, with all subtotals."""
    return report.publish_demand_cube(
        Sources.in_folder(spark, data_dir), new_scratch_folder(spark)
    )


def tool_family_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per role, each tool's share of the vacancies that require any tool in its family."""
    market = Market.in_folder(spark, data_dir)
    return demand.compute_skill_family_shares(
        market.classified("skill", "role"), market.vocabulary
    )


def approx_employers_per_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct employers per skill, a metric that one large agency cannot dominate."""
    return demand.estimate_employers_per_skill(
        Market.in_folder(spark, data_dir).classified(
            "skill", "place", keep=["employer"]
        )
    )


def salary_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise advertised yearly pay by role and currency."""
    return salaries.summarise_pay_by_role(
        Market.in_folder(spark, data_dir).classified("role", keep=["salary"])
    )


def skill_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's monthly share of new vacancies to track changes in demand."""
    return trends.compute_monthly_skill_shares(
        Market.in_folder(spark, data_dir).classified("skill", keep=["publish_month"])
    )


def role_place_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly vacancies by role and country or area."""
    market = Market.in_folder(spark, data_dir)
    return trends.count_monthly_role_places(
        market.classified("role", "place", keep=["publish_month"])
    )


def skill_demand_forecast(
    spark: SparkSession, data_dir: str, days_ahead: Sequence[int] = (7, 14, 21, 28)
) -> DataFrame:
    """Forecast each skill's share of listed vacancies from its linear trend, over the next four weeks by default."""
    market = Market.in_folder(spark, data_dir)
    return trends.forecast_skill_shares(
        market.classified("skill"), market.postings, days_ahead
    )


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for skill pairs to show which co-occur more often than expected by chance."""
    market = Market.in_folder(spark, data_dir)
    return combinations.compute_skill_pair_lift(
        market.classified("skill"), market.vocabulary
    )


def skill_bundles(
    spark: SparkSession, data_dir: str, min_vacancies: int = 3, min_share: float = 0.01
) -> DataFrame:
    """Find sets of two or more skills that are frequently required together."""
    classified = Market.in_folder(spark, data_dir).classified("skill")
    return combinations.find_frequent_skill_sets(classified, min_vacancies, min_share)


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vacancies by the opening they advertise so that reposts do not inflate demand."""
    return duplicates.group_reposts(Market.in_folder(spark, data_dir).vacancies)


def cross_board_duplicates(
    spark: SparkSession, data_dir: str, within_days: int = 14
) -> DataFrame:
    """Find regional vacancies that are also on the global board and would be double-counted in merged totals."""
    merged = get_latest_board_records(
        Sources.in_folder(spark, data_dir)["job_payloads"]
    )
    matches = duplicates.find_cross_board_duplicates(
        merged, REGIONAL_BOARD.source, GLOBAL_BOARD.source, within_days
    )
    return matches.toDF("regional_job_id", "global_job_id", "matches")


def merged_skill_demand(
    spark: SparkSession, data_dir: str, within_days: int = 14
) -> DataFrame:
    """Compute skill demand from deduplicated openings on both job boards, with regional-only counts."""
    market = Market.in_folder(spark, data_dir)
    merged = materialize(get_latest_board_records(market.sources["job_payloads"]))
    flagged = duplicates.with_opening_ids(
        merged, REGIONAL_BOARD.source, GLOBAL_BOARD.source, within_days
    )
    classified = market.vocabulary.classify(
        flagged.filter("NOT is_copy"), "skill", keep=["source", "job_id"]
    )
    is_regional = col("source") == REGIONAL_BOARD.source
    shares = demand.compute_vacancy_shares(
        classified, "skills", "skill", regional_only=is_regional
    )
    return shares.drop("total").withColumn("demand_rank", demand.rank_by_vacancies())


def merged_role_regions(
    spark: SparkSession, data_dir: str, within_days: int = 14
) -> DataFrame:
    """Count deduplicated openings on both job boards by role and area, with regional-only counts."""
    return report.publish_role_regions(
        Sources.in_folder(spark, data_dir), new_scratch_folder(spark), within_days
    )


def vacancy_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each vacancy's listing periods and removal dates from repeated fetches."""
    return listings.compute_listing_periods(Market.in_folder(spark, data_dir).postings)


def vacancy_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, relisted, edited and dropped vacancies between consecutive fetch dates."""
    return listings.compute_daily_turnover(Market.in_folder(spark, data_dir).postings)
