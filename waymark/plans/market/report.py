"""Publish the dashboard's tables and files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, explode, expr, lit, when

from waymark.plans.market import demand, salaries, trends
from waymark.plans.market.duplicates import with_opening_ids
from waymark.plans.market.vacancies import Market
from waymark.plans.market.vocabulary import Vocabulary
from waymark.sources.boards import (
    GLOBAL_BOARD,
    REGIONAL_BOARD,
    Board,
    get_latest_records,
    read_vacancies,
    split_rejects,
)
from waymark.sources.catalog import Sources
from waymark.sources.csv_files import CsvExport
from waymark.sources.scratch import materialize, scratch_scope
from waymark.sources.tables import SnapshotTable, publish_tables

# Maps each dimension (one summary file each) to the SQL expression for a classified vacancy's label array.
DIMENSIONS = {
    "skill": "skills",
    "role": "array(role)",
    "place": "places",
    "region": "regions",
}

_SELECTED_FIELDS = (
    "job_id",
    "title",
    "company",
    "location",
    "work_mode",
    "published_at",
    "fetched_at",
)


def publish_market_report(
    sources: Sources, target: str, board: Board = GLOBAL_BOARD
) -> DataFrame:
    """Classify one board's raw vacancies using the vocabulary and return their summary.

    Publishes the ``rejected``, ``vacancies``, ``skills`` and ``summary`` tables under ``target``, plus one
    CSV file per dimension, such as ``skill_summary``.
    """
    sources.check("job_payloads", "job_terms")
    spark = sources.spark
    payloads = sources["job_payloads"].filter(col("source") == board.source)
    with scratch_scope(spark):
        records, rejects = split_rejects(read_vacancies(payloads, [board]))
        classified = Vocabulary(sources["job_terms"]).classify(
            get_latest_records(records, ["job_id"]),
            "skill",
            "role",
            "place",
            keep=_SELECTED_FIELDS,
        )
        vacancies, _ = publish_tables(target, vacancies=classified, rejected=rejects)

    skills = vacancies.select("job_id", explode("skills").alias("skill"))
    summary, _ = publish_tables(
        target, summary=summarise_dimensions(vacancies), skills=skills
    )

    def build_ranking(dimension: str) -> DataFrame:
        # The row count is bounded by the vocabulary size, so each summary fits in a single sorted file.
        dimension_summary = summary.filter(col("dimension") == dimension).drop(
            "dimension"
        )
        return dimension_summary.coalesce(1).sortWithinPartitions(
            "demand_rank", "label"
        )

    publish_tables(
        target,
        CsvExport,
        **{
            f"{dimension}_summary": build_ranking(dimension) for dimension in DIMENSIONS
        },
    )
    return summary


def publish_role_regions(
    sources: Sources,
    target: str,
    within_days: int = 14,
    global_board: Board = GLOBAL_BOARD,
    regional_board: Board = REGIONAL_BOARD,
) -> DataFrame:
    """Publish opening counts by role and area, deduplicated across two boards, to ``target/role_regions``.

    A regional vacancy is a duplicate if a global one with the same company and title was published within
    ``within_days``. The opening takes its role from the global listing and its places from all its listings.
    Invalid pages and records are written to ``target/rejected``.
    """
    sources.check("job_payloads", "job_terms")
    spark = sources.spark
    opening_keys = ["opening_source", "opening_id"]
    fields = ("title", "company", "location", "published_at")
    with scratch_scope(spark):
        payloads = sources["job_payloads"]
        records, rejects = split_rejects(
            read_vacancies(payloads, [global_board, regional_board], fields)
        )
        SnapshotTable(spark, f"{target}/rejected").replace(rejects)
        vacancies = get_latest_records(records, ["source", "job_id"]).select(
            "source", "job_id", *fields
        )
        listings = materialize(
            with_opening_ids(
                vacancies, regional_board.source, global_board.source, within_days
            )
        )
        with_canonical_titles = listings.withColumn(
            "title", when(~col("is_copy"), col("title"))
        )
        duplicated_openings = (
            listings.filter("is_copy").select(*opening_keys, "is_copy").distinct()
        )
        openings = Vocabulary(sources["job_terms"]).classify(
            with_canonical_titles, "role", "place", keep=opening_keys
        )
        openings = openings.join(duplicated_openings, opening_keys, "left").withColumns(
            {
                "regional_only": col("opening_source") == regional_board.source,
                "on_both": col("is_copy").isNotNull(),
            }
        )
        return SnapshotTable(spark, f"{target}/role_regions").replace(
            demand.count_openings_by_role_and_area(openings)
        )


def publish_demand_reports(sources: Sources, target: str, top: int = 5) -> DataFrame:
    """Classify the stored postings once into ``target/vacancies``, and publish the demand reports from that table.

    This avoids rescanning the descriptions for each report. Returns the classified vacancies.
    """
    sources.check("job_postings", "job_terms")
    market = Market(sources)
    classified = market.classified(
        "skill",
        "role",
        "place",
        keep=["employer", "work_mode", "publish_month", "salary"],
    )
    vacancies = SnapshotTable(sources.spark, f"{target}/vacancies").replace(classified)
    with scratch_scope(sources.spark):
        publish_tables(
            target,
            skill_demand=demand.rank_skills(vacancies, market.vocabulary),
            role_volume=demand.rank_roles(vacancies),
            region_share=demand.count_vacancies_by_region(vacancies),
            top_skills_by_role_region=demand.get_top_skills(vacancies, top),
            tool_family_share=demand.compute_skill_family_shares(
                vacancies, market.vocabulary
            ),
            skill_trends=trends.compute_monthly_skill_shares(vacancies),
            role_place_trends=trends.count_monthly_role_places(vacancies),
            salary_by_role=salaries.summarise_pay_by_role(vacancies),
        )
    return vacancies


def publish_demand_cube(sources: Sources, target: str) -> DataFrame:
    """Publish distinct vacancy counts from the stored postings for every combination of skill, role and place."""
    sources.check("job_postings", "job_terms")
    classified = Market(sources).classified("skill", "role", "place")
    return SnapshotTable(sources.spark, target).replace(
        demand.build_demand_cube(classified)
    )


def summarise_dimensions(vacancies: DataFrame) -> DataFrame:
    """Compute the vacancy count, share and rank of every label in each of ``DIMENSIONS``."""
    labels_by_dimension = create_map(
        *(
            part
            for name, labels_sql in DIMENSIONS.items()
            for part in (lit(name), expr(labels_sql))
        )
    )
    exploded = vacancies.select(
        explode(labels_by_dimension).alias("dimension", "labels")
    )
    shares = demand.compute_vacancy_shares(exploded, "labels", "label", "dimension")
    return shares.drop("total").withColumn(
        "demand_rank", demand.rank_by_vacancies("dimension")
    )
