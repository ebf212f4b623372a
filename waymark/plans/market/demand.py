"""Aggregate classified vacancies by skill, role and place.

Inputs have one row per vacancy, as returned by ``Vocabulary.classify``, so plain counts equal distinct
counts and allow map-side aggregation. Window functions run on aggregated rows, bounded by the vocabulary size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    rank,
    row_number,
    size,
    struct,
    trim,
    when,
)

from waymark.operators.summaries import count_labels
from waymark.plans.market.vocabulary import Vocabulary

ALL = "All"
NO_SKILL = "None"
# HyperLogLog sketches with 2**13 buckets have a standard error of about one percent.
_HLL_LG_CONFIG_K = 13


def compute_vacancy_shares(
    vacancies: DataFrame,
    labels_col: str,
    output_col: str,
    *group_cols: str,
    zeros: bool = False,
    **count_conditions: Column
) -> DataFrame:
    """Run ``count_labels``, rename the count to ``vacancies`` and add its ``share`` of the group's ``total``."""
    counts = count_labels(
        vacancies, labels_col, output_col, group_cols, zeros=zeros, **count_conditions
    ).withColumnRenamed("count", "vacancies")
    return counts.withColumn("share", col("vacancies") / col("total"))


def rank_by_vacancies(*partition_cols: str) -> Column:
    """Rank the rows in each partition by descending ``vacancies``, leaving gaps after ties."""
    return rank().over(Window.partitionBy(*partition_cols).orderBy(desc("vacancies")))


def rank_skills(vacancies: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Rank every skill in the vocabulary by vacancy count, including skills with no vacancies."""
    # The null skill row holds the total vacancy count, even when no vacancy has any skill.
    skill_mentions = vacancies.select(
        explode(array_prepend("skills", None)).alias("skill"), lit(1).alias("asks")
    )
    zero_counts = vocabulary.of_kind("skill").select("label", lit(0))
    counts = (
        skill_mentions.union(zero_counts)
        .groupBy("skill")
        .agg(F.sum("asks").alias("vacancies"))
    )
    shares = counts.withColumn(
        "share", expr("try_divide(vacancies, max(vacancies) OVER ())")
    )
    return shares.dropna(subset="skill").withColumn("demand_rank", rank_by_vacancies())


def rank_roles(vacancies: DataFrame) -> DataFrame:
    """Rank roles by vacancy count and count the distinct employers hiring for each."""
    return (
        vacancies.groupBy("role")
        .agg(
            count("*").alias("vacancies"), count_distinct("employer").alias("companies")
        )
        .withColumns(
            {
                "share": expr("vacancies / sum(vacancies) OVER ()"),
                "volume_rank": rank_by_vacancies(),
            }
        )
    )


def count_vacancies_by_region(vacancies: DataFrame) -> DataFrame:
    """Count total and fully remote vacancies per region. A vacancy with multiple regions counts in each."""
    is_remote = lower(trim("work_mode")) == "remote"
    return compute_vacancy_shares(
        vacancies, "regions", "region", remote_vacancies=is_remote
    ).selectExpr(
        "region",
        "vacancies",
        "share",
        "remote_vacancies",
        "remote_vacancies / vacancies AS remote_share",
    )


def get_top_skills(vacancies: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` skills by vacancy count for each role and region, breaking ties by name."""
    shares = compute_vacancy_shares(
        vacancies.withColumn("region", explode("regions")),
        "skills",
        "skill",
        "role",
        "region",
    )
    skill_rank = row_number().over(
        Window.partitionBy("role", "region").orderBy(desc("vacancies"), "skill")
    )
    return (
        shares.drop("total")
        .withColumn("skill_rank", skill_rank)
        .filter(col("skill_rank") <= top_n)
    )


def build_demand_cube(vacancies: DataFrame) -> DataFrame:
    """Count distinct vacancies for every combination of skill, role and place, with all subtotals.

    ``grain`` is a bitmask of the rolled-up dimensions: 4 for skill, 2 for role and 1 for place. Each vacancy is
    exploded to one row per cube cell, with null marking a subtotal, which avoids a distinct count per cell.
    """
    skills = when(size("skills") > 0, col("skills")).otherwise(array(lit(NO_SKILL)))
    dimensions = {"skill": skills, "role": array("role"), "place": col("places")}
    exploded = vacancies
    for name, labels in dimensions.items():
        exploded = exploded.withColumn(name, explode(array_prepend(labels, None)))
    grain = expr(
        "4 * int(skill IS NULL) + 2 * int(role IS NULL) + int(place IS NULL) AS grain"
    )
    counts = exploded.groupBy(*dimensions).agg(count("*").alias("vacancies"))
    return counts.select(
        grain,
        *(coalesce(name, lit(ALL)).alias(name) for name in dimensions),
        "vacancies"
    )


def count_openings_by_role_and_area(openings: DataFrame) -> DataFrame:
    """Count openings by role, region, place, role and region, and role and place, with a job board breakdown.

    ``grain`` names the grouping set. ``role`` or ``area`` is ``All`` when that dimension is rolled up.
    """
    all_areas = array(lit(ALL))
    role = col("role")
    grouping_sets = {
        "role": (role, all_areas),
        "region": (lit(ALL), col("regions")),
        "place": (lit(ALL), col("places")),
        "role_region": (role, col("regions")),
        "role_place": (role, col("places")),
    }
    grouping_structs = (
        struct(lit(name).alias("grain"), role_col.alias("role"), areas.alias("areas"))
        for name, (role_col, areas) in grouping_sets.items()
    )
    counts = (
        openings.select(inline(array(*grouping_structs)), "regional_only", "on_both")
        .withColumn("area", explode("areas"))
        .groupBy("grain", "role", "area")
        .agg(
            count("*").alias("openings"),
            *(count_if(name).alias(name) for name in ("regional_only", "on_both"))
        )
    )
    return counts.withColumn(
        "share", expr("openings / sum(if(grain = 'role', openings, 0)) OVER ()")
    )


def compute_skill_family_shares(
    vacancies: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Compute, per role, each skill's share of the vacancies that require any skill in its family.

    ``sole_vacancies`` counts the vacancies in which it is the only skill from that family.
    """
    families = vocabulary.of_kind("skill").selectExpr("label AS skill", "family")
    skill_mentions = vocabulary.join(
        vacancies.select("job_id", "role", explode("skills").alias("skill")),
        families,
        ["skill"],
    )
    family_skills = skill_mentions.groupBy("job_id", "role", "family").agg(
        collect_set("skill").alias("skills")
    )
    return compute_vacancy_shares(
        family_skills,
        "skills",
        "skill",
        "role",
        "family",
        sole_vacancies=size("skills") == 1,
    ).selectExpr(
        "role",
        "family",
        "skill",
        "vacancies",
        "total AS family_vacancies",
        "share",
        "sole_vacancies",
    )


def estimate_employers_per_skill(vacancies: DataFrame) -> DataFrame:
    """Estimate distinct employers per skill and region, merging the HyperLogLog sketches for overall totals."""
    regional_sketches = (
        vacancies.withColumn("skill", explode("skills"))
        .withColumn("region", explode("regions"))
        .groupBy("skill", "region")
        .agg(hll_sketch_agg("employer", _HLL_LG_CONFIG_K).alias("employers"))
    )
    return (
        regional_sketches.withColumn("region", explode(array("region", lit(ALL))))
        .groupBy("skill", "region")
        .agg(hll_sketch_estimate(hll_union_agg("employers")).alias("companies"))
    )
