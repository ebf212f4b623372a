"""Tests for skill, role and location classification and salary parsing, using synthetic vacancies."""

import pytest

from tests.awkward_data import TERMS
from tests.builders import day, make_df, settings
from tests.comparison import collect_sorted_rows
from waymark.plans.market import combinations, duplicates, salaries, vocabulary
from waymark.plans.market.vacancies import get_latest_postings, find_unmapped_tags
from waymark.sources.catalog import SCHEMAS


@pytest.fixture(params=["broadcast", "shuffled"])
def terms(request, spark, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(vocabulary, "MAX_BROADCAST_TERMS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield vocabulary.Vocabulary(make_df(spark, SCHEMAS["job_terms"], TERMS))


def vacancies(spark, column: str, values):
    rows = [
        {"job_id": job_id, "fetched_at": day(0), column: value}
        for job_id, value in enumerate(values)
    ]
    return make_df(spark, SCHEMAS["job_postings"], rows)


def classify_values(
    spark, terms, kind: str, input_column: str, values, output_column: str
) -> list:
    return [
        result
        for _, result in collect_sorted_rows(
            terms.classify(vacancies(spark, input_column, values), kind),
            "job_id",
            output_column,
        )
    ]


def test_get_latest_postings_keeps_entire_latest_row(spark):
    rows = [
        (1, day(40), None, "new"),
        (1, day(0), "old address", "old"),
        (1, day(40), None, "new"),
    ]
    latest_df = get_latest_postings(make_df(spark, SCHEMAS["job_postings"], rows))
    assert collect_sorted_rows(latest_df, "url", "title", "publish_month") == [
        (None, "new", day(0).date())
    ]


def test_skills_match_whole_words_in_full_text_ignoring_markup(spark, terms):
    expected = {
        "T-SQL Server": ["SQL", "SQL Server"],
        "mysql, estadistica, C": [],
        "<a title='java'>Power</a>&nbsp;BI": ["Power BI"],
        "<p>" + "1 < 2 " * 200_000 + "c++": ["C++"],
        None: [],
    }
    assert classify_values(
        spark, terms, "skill", "description", expected, "skills"
    ) == list(expected.values())


def test_vocabulary_lists_labels_regardless_of_size(terms):
    assert terms.labels("role") == [
        "Data Analyst",
        "Data Engineer",
        "Database Administrator",
        "Team Lead",
    ]


def test_alias_does_not_match_across_tags(spark, terms):
    tags = [["power", "bi"], [None, "Power_BI"]]
    assert classify_values(spark, terms, "skill", "tags", tags, "skills") == [
        [],
        ["Power BI"],
    ]


def test_role_uses_earliest_then_longest_match(spark, terms):
    expected = {
        "DBA / Data Engineer": "Database Administrator",
        "Sr Data Engineer Lead": "Team Lead",
        None: "Other",
    }
    assert classify_values(spark, terms, "role", "title", expected, "role") == list(
        expected.values()
    )


def test_overlapping_place_matches_are_all_returned(spark, terms):
    regions = classify_values(
        spark, terms, "place", "location", ["New Mexico", "México", ""], "regions"
    )
    assert list(map(sorted, regions)) == [
        ["North America", "USA"],
        ["LATAM"],
        ["Unknown"],
    ]


def test_skill_suggestions_match_at_edit_distance_one(spark, terms):
    similar_tags = ["ava", "jav", "jva", "xjava", "javá", "jaba"]
    dissimilar_tags = ["jaav", "sq"]
    result_df = find_unmapped_tags(
        vacancies(spark, "tags", [[*similar_tags, *dissimilar_tags, "JAVA 8", "!"]]),
        terms,
        shortest_alias=4,
    )
    assert dict(
        collect_sorted_rows(result_df, "tag", "suggested_skill")
    ) == dict.fromkeys(similar_tags, "Java") | dict.fromkeys(dissimilar_tags)


def test_frequent_skill_sets_min_support_is_inclusive(spark):
    baskets = [(["a", "b"],)] * 7 + [(["c", "d"],)] * 6 + [([],)] * 87
    itemsets_df = combinations.find_frequent_skill_sets(
        make_df(spark, "skills array<string>", baskets), 3, 0.07
    )
    assert collect_sorted_rows(itemsets_df) == [("a, b", 2, 7, 0.07)]


def test_duplicate_detection_window_bounds_are_inclusive(spark):
    schema = "source string, job_id bigint, company string, title string, published_at timestamp_ntz"
    candidates = [
        ("other", job_id, "ACME", "dba", day(offset))
        for job_id, offset in ((9, -14), (8, 14), (7, 14.001))
    ]
    df = make_df(
        spark,
        schema,
        [
            ("own", 1, "Acme!", "DBA", day(0)),
            ("own", 2, "Acme", "DBA", None),
            *candidates,
        ],
    )
    assert collect_sorted_rows(
        duplicates.find_cross_board_duplicates(df, "own", "other", within_days=14)
    ) == [(1, 8, 2)]


def test_yearly_pay_is_parsed_from_free_text(spark):
    expected = {
        "$50k - $75k": ("USD", 62_500),
        "£50–70K": ("GBP", 60_000),
        "USD 60,000-80k": ("USD", 70_000),
        "€12.50/hour": ("EUR", 26_000),
        "R$ 9,000 per month": ("BRL", 108_000),
        "€50.000 - €60.000": ("EUR", 55_000),
        "€60 000": ("EUR", 60_000),
        "3.500,50\xa0€ monthly": ("EUR", 42_006),
        "45k€": ("EUR", 45_000),
        "$90,000 per year, 4 day week": ("USD", 90_000),
        "40 hours/week, $60k": ("USD", 60_000),
        "401k match, $120,000": ("USD", 120_000),
        "401k $120,000": ("USD", 120_000),
        "$45/h": ("USD", 93_600),
        "$40/hr to $50/hr": ("USD", 93_600),
        "Hourly rate: $45": ("USD", 93_600),
        "$5,000/mo": ("USD", 60_000),
        "USD 60000 - USD 80000": ("USD", 70_000),
        "$80,000 CAD": ("CAD", 80_000),
        "$80,000 a year (CAD)": ("CAD", 80_000),
        "$45": (None, None),
        "60,000": (None, None),
        "S$90,000": (None, None),
        "$30,000 per quarter": (None, None),
        "$12,000 bi-weekly": (None, None),
        "$50k - €60k": (None, None),
        "$90k - $50k": (None, None),
        "$100k plus $20k bonus": (None, None),
        "competitive": (None, None),
        None: (None, None),
    }
    parsed_rows = salaries.with_yearly_pay(
        vacancies(spark, "salary", expected)
    ).collect()
    assert {
        row.salary: (row.currency, row.yearly_pay) for row in parsed_rows
    } == expected
