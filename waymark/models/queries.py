"""Queries that train and apply each model on a directory of source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.models import cycle_outcomes, skill_discovery, stage_linking, vacancy_roles
from waymark.plans.cycles.model import Cycles
from waymark.plans.cycles.rules import CUSTOMER_TYPE_KEYS, DEFAULT_RULES, CycleRules
from waymark.plans.market.vacancies import Market


def signing_propensity(
    spark: SparkSession,
    data_dir: str,
    learn_before: datetime = datetime(2022, 1, 1),
    rules: CycleRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the signing probability of recent leads from their customer type and sales owner."""
    cycles = Cycles.in_folder(spark, data_dir, rules)
    outcomes = cycles.timeline.select(
        "sales_stage_id", "macro_id", "sales_creation_date", "new_signing_date"
    )
    features_df = cycles.with_traits(outcomes, *CUSTOMER_TYPE_KEYS, "sales_owner_id")
    return cycle_outcomes.score_signing_chance(features_df, learn_before)


def completion_time_model(
    spark: SparkSession,
    data_dir: str,
    learn_before: datetime = datetime(2022, 1, 1),
    rules: CycleRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the days to completion for recently signed cycles, using only features available at signing."""
    cycles = Cycles.in_folder(spark, data_dir, rules)
    signed_cycles = cycles.with_proposal_size(
        cycles.timeline.filter("new_signing_date IS NOT NULL")
    ).select(
        "sales_stage_id",
        "macro_id",
        "new_signing_date",
        "new_completion_date",
        "new_proposal_attributes",
    )
    features_df = cycles.with_traits(signed_cycles, *CUSTOMER_TYPE_KEYS)
    return cycle_outcomes.predict_days_to_complete(features_df, learn_before)


def need_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 4,
    rules: CycleRules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster cycles by original size and growth to find common patterns in new customer needs."""
    cycles = Cycles.in_folder(spark, data_dir, rules)
    cycle_sizes = cycles.with_sizes(cycles.timeline.select("sales_stage_id", "main_id"))
    return cycle_outcomes.cluster_needs(cycle_sizes, clusters)


def learned_stage_linking(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Propose delivery stage links for multi-lead customers, using rates learned from single-lead customers."""
    cycles = Cycles.in_folder(spark, data_dir, rules)
    leads = cycles.sales.groupBy(
        "macro_id", "sales_stage_id", "sales_creation_date"
    ).agg(
        F.min("new_signing_date").alias("new_signing_date"),
        F.min("start_time").alias("delivery_start"),
    )
    return stage_linking.propose_links(cycles.delivery_stages, leads)


def role_classifier(
    spark: SparkSession, data_dir: str, learn_before: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Predict roles from descriptions and tags so that vacancies with ambiguous titles can be counted by role."""
    market = Market.in_folder(spark, data_dir)
    return vacancy_roles.predict_roles(
        market.vacancies, market.vocabulary, learn_before
    )


def emerging_skill_discovery(
    spark: SparkSession, data_dir: str, min_score: float = 0.5, min_contexts: int = 2
) -> DataFrame:
    """Find tools and skills in vacancy descriptions that are missing from the vocabulary."""
    market = Market.in_folder(spark, data_dir)
    return skill_discovery.discover_skills(
        market.vacancies, market.vocabulary, min_score, min_contexts
    )
