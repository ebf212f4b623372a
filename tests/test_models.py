"""Tests for the models on held-out data and with little or no training data."""

from collections import Counter
from decimal import Decimal
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.awkward_data import TERMS
from tests.builders import day, make_df
from tests.comparison import collect_sorted_rows
from waymark.models import cycle_outcomes, queries, stage_linking
from waymark.models.skill_discovery import discover_skills
from waymark.models.vacancy_roles import predict_roles
from waymark.plans.market.vacancies import Market, get_latest_postings
from waymark.plans.market.vocabulary import Vocabulary
from waymark.sources.catalog import SCHEMAS

CYCLE_SCHEMA = (
    "sales_stage_id bigint, sales_creation_date timestamp_ntz, new_signing_date timestamp_ntz,"
    " new_completion_date timestamp_ntz, segment string, channel string, territory string, sales_owner_id bigint,"
    " new_proposal_attributes decimal(18,2)"
)
LEAD_SCHEMA = (
    "macro_id bigint, sales_stage_id bigint, sales_creation_date timestamp_ntz, new_signing_date timestamp_ntz,"
    " delivery_start timestamp_ntz"
)
STAGE_SCHEMA = (
    "delivery_stage_id bigint, macro_id bigint, delivery_creation_date timestamp_ntz"
)


def test_signing_propensity_beats_random_ranking_on_holdout(spark, sample_dir):
    scored = queries.signing_propensity(spark, sample_dir).toPandas()
    signed, unsigned = (
        scored.probability[scored.signed == outcome].to_numpy()
        for outcome in (True, False)
    )
    auc = (np.sign(signed[:, None] - unsigned).mean() + 1) / 2
    assert auc >= 0.62
    assert scored.probability.mean() == pytest.approx(scored.signed.mean(), abs=0.15)


@pytest.mark.parametrize(
    "model",
    [cycle_outcomes.score_signing_chance, cycle_outcomes.predict_days_to_complete],
)
def test_predictions_avoid_label_leakage_and_handle_sparse_history(spark, model):
    history = [
        (
            n,
            day(0),
            day(1) if n % 3 else None,
            day(2 + n),
            "ab"[n % 2],
            "web",
            None,
            None,
            Decimal(n),
        )
        for n in range(12)
    ]

    def predict(train_rows: list[tuple], outcome_at) -> float:
        holdout_rows = [
            (100, day(60), day(61), outcome_at, "unseen"),
            (101, day(60), outcome_at, None, "unseen"),
        ]
        result = model(
            make_df(spark, CYCLE_SCHEMA, train_rows + holdout_rows),
            learn_before=day(50),
        )
        return result.where("sales_stage_id = 100").first()[2]

    assert predict(history, None) == pytest.approx(predict(history, day(500)))
    assert 0 <= predict([], None) < 1
    assert 0 < predict(history[1:2], None) <= 2


def test_need_clusters_are_compact_and_converged(spark, sample_dir):
    clustered = queries.need_clusters(spark, sample_dir).toPandas()
    points, labels = (
        clustered[["log_size", "log_growth"]].to_numpy(),
        clustered.cluster_id.to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert np.square(points - centroids[labels]).sum() <= np.square(points).sum() / 2


@pytest.mark.parametrize(
    "designs, clusters", [([], 0), ([2, 2], 1), ([2, 2, 9, 0, None], 2)]
)
def test_identical_needs_share_a_cluster(spark, designs, clusters):
    schema = "sales_stage_id bigint, original_attributes decimal(18,2), new_design_attributes decimal(18,2)"
    cycles = make_df(
        spark,
        schema,
        [(stage_id, 1, design) for stage_id, design in enumerate(designs)],
    )
    assert (
        cycle_outcomes.cluster_needs(cycles, 4).select("cluster_id").distinct().count()
        == clusters
    )


def test_role_classifier_beats_majority_class_baseline_on_holdout(spark, sample_dir):
    predictions = collect_sorted_rows(
        queries.role_classifier(spark, sample_dir), "title_role", "predicted_role"
    )
    labelled = [
        (actual, predicted) for actual, predicted in predictions if actual != "Other"
    ]
    baseline_accuracy = max(Counter(actual for actual, _ in labelled).values()) / len(
        labelled
    )
    assert (
        mean(actual == predicted for actual, predicted in labelled)
        >= baseline_accuracy + 0.15
    )
    assert {None, "Other"}.isdisjoint(predicted for _, predicted in predictions)


def test_predicted_role_does_not_depend_on_title(spark):
    vacancies = make_df(
        spark,
        "job_id bigint, first_fetched_at timestamp_ntz, title string, description string, tags array<string>",
        [
            *((job_id, day(0), "Data Analyst", "Power BI") for job_id in (1, 2, 3)),
            *((job_id, day(0), "Data Engineer", "Java", ["C++"]) for job_id in (4, 5)),
            (6, day(9), "Data Engineer (Java, C++)"),
            (7, day(0), "Power BI wizard", "Java and C++"),
        ],
    )
    result = predict_roles(
        vacancies,
        Vocabulary(make_df(spark, SCHEMAS["job_terms"], TERMS)),
        learn_before=day(5),
    )
    assert collect_sorted_rows(result) == [
        (6, "Data Engineer", "Data Analyst"),
        (7, "Other", "Data Engineer"),
    ]


def test_discovers_skills_held_out_of_vocabulary(spark, sample_dir):
    market = Market.in_folder(spark, sample_dir)
    is_held_out = col("label").isin("Tableau", "Airflow", "Data Governance")
    held_out = {
        alias
        for (alias,) in collect_sorted_rows(
            market.vocabulary.terms.where(is_held_out), "alias"
        )
    }
    unknown = {
        term
        for (term,) in collect_sorted_rows(
            queries.emerging_skill_discovery(spark, sample_dir), "term"
        )
    }
    discovered = discover_skills(
        market.vacancies,
        Vocabulary(market.vocabulary.terms.where(~is_held_out)),
        0.5,
        2,
    )
    assert (
        held_out
        <= {term for (term,) in collect_sorted_rows(discovered, "term")}
        <= held_out | unknown
    )
    assert 0 < len(unknown) <= 10


def test_discovers_multi_word_skill(spark):
    skills = ["SQL", "Java", "Power BI", "C++", "COBOL"] * 2 + [
        "Very Large Scale Data Plumbing"
    ]
    rows = [
        {
            "job_id": job_id,
            "fetched_at": day(0),
            "description": f"We work with {skill}. You know {skill} well.",
        }
        for job_id, skill in enumerate(skills)
    ]
    vacancies = get_latest_postings(make_df(spark, SCHEMAS["job_postings"], rows))
    discovered = discover_skills(
        vacancies, Vocabulary(make_df(spark, SCHEMAS["job_terms"], TERMS)), 0.5, 2
    )
    assert collect_sorted_rows(discovered, "term", "contexts", "vacancies") == [
        ("very large scale data plumbing", 2, 1)
    ]


@pytest.mark.parametrize(
    "unknown",
    [["windows server"], ["java server", "windows server"]],
    ids=["nested", "closer"],
)
def test_skill_is_not_truncated_at_word_that_follows_known_skill(spark, unknown):
    rows = [
        {
            "job_id": job_id,
            "fetched_at": day(0),
            "description": f"We work with {skill}. You know {skill} well.",
        }
        for job_id, skill in enumerate(["SQL Server"] * 8 + unknown)
    ]
    vacancies = get_latest_postings(make_df(spark, SCHEMAS["job_postings"], rows))
    discovered = discover_skills(
        vacancies, Vocabulary(make_df(spark, SCHEMAS["job_terms"], TERMS)), 0.5, 2
    )
    assert collect_sorted_rows(discovered, "term", "contexts", "vacancies") == [
        (term, 2, 1) for term in unknown
    ]


def test_rates_are_stages_per_day_observed(spark):
    # The first two leads are observed for 100 and 70 days, giving 36 and 6 days of exposure in the band from day 64.
    leads = make_df(
        spark,
        LEAD_SCHEMA,
        [(1, 1, day(0)), (2, 2, day(30)), (3, 3, day(90), day(91), day(99))],
    )
    rates = stage_linking.learn_rates(
        make_df(spark, STAGE_SCHEMA, [(7, 1, day(100)), (8, 3, day(99.5))]), leads
    )
    assert rates[stage_linking.CREATED][
        stage_linking.AGE_BANDS.index(64)
    ] == pytest.approx(1.5 / (36 + 6 + 64))
    assert rates[stage_linking.VISITED][0] == pytest.approx(1.5 / (1 + 1))
