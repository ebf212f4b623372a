"""Tests for the job market reports, using a small synthetic dataset and hand-calculated expected values."""

import json
from datetime import date, datetime

import pytest

from tests.awkward_data import TERMS
from tests.builders import write_tables
from tests.comparison import assert_same_rows, collect_sorted_rows
from waymark.plans.ingest import queries as ingest
from waymark.plans.market import queries

FIRST = date(2024, 1, 8)
SECOND = date(2024, 1, 15)
THIRD = date(2024, 2, 5)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
ANALYST = "Data Analyst"
ADMIN = "Database Administrator"


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a helper that runs a query on the test data and asserts the filtered result matches the expected rows."""

    def make_postings(vacancy: dict, *fetch_dates: date) -> list[dict]:
        return [
            vacancy | {"fetched_at": datetime(day.year, day.month, day.day, 6)}
            for day in fetch_dates
        ]

    job_1 = {
        "job_id": 1,
        "title": ANALYST,
        "company": "Acme, Inc.",
        "description": "Power BI and data; t-sql",
    }
    job_1 |= {
        "location": "Peru, México",
        "work_mode": " Remote ",
        "published_at": datetime(2024, 1, 31, 23, 59, 59),
    }
    job_2 = {
        "job_id": 2,
        "title": "data analyst (SQL)",
        "company": "acme inc",
        "location": "U.S. or Peru",
    }
    job_3 = {
        "job_id": 3,
        "title": "DBA",
        "tags": ["C++", "SQL", "Data", "data"],
        "published_at": datetime(2024, 2, 1),
    }
    job_4 = {
        "job_id": 4,
        "company": "Zed",
        "description": "databases",
        "location": "U.S.",
        "work_mode": "remote",
    }
    postings = [
        *make_postings(job_1 | {"tags": ["cobol"]}, FIRST, FIRST),
        *make_postings(job_1 | {"tags": ["SQL"], "salary": "$50k - $70k"}, THIRD),
        *make_postings(
            job_2 | {"work_mode": "remote-first", "salary": "$50/hour"}, FIRST, SECOND
        ),
        *make_postings(job_3 | {"title": "DBA, senior"}, SECOND),
        *make_postings(job_3 | {"salary": "about 60"}, THIRD),
        *make_postings(job_4 | {"salary": "competitive"}, THIRD),
    ]
    global_jobs = [
        {
            "id": 3,
            "title": "DBA",
            "company": "Acme",
            "location": "Peru",
            "published_at": "2024-02-01T00:00",
            "tags": ["java"],
        },
        {"id": "5", "title": "Data Analyst SQL", "location": "Mars", "perks": None},
    ]
    duplicate_job = {
        "ref": 3,
        "headline": "dba",
        "employer": {"name": "ACME"},
        "created": "2024-02-15T00:00:00Z",
    }
    regional_jobs = [
        duplicate_job | {"place": {"country": "México"}},
        {"ref": 5, "headline": "Chef", "place": {"country": "Peru"}, "summary": "SQL"},
    ]
    payloads = [
        (1, "global_board", datetime(2024, 2, 20), json.dumps({"jobs": global_jobs})),
        *(
            (
                payload_id,
                "regional_board",
                datetime(2024, 2, 21),
                json.dumps({"results": regional_jobs}),
            )
            for payload_id in (2, 3)
        ),
    ]
    source_dir = write_tables(
        tmp_path_factory.mktemp("market"),
        job_postings=postings,
        job_payloads=payloads,
        job_terms=TERMS,
    )

    def assert_query_result(
        query, expected: list[tuple], where: str = "true", **query_kwargs
    ) -> None:
        assert_same_rows(
            collect_sorted_rows(query(spark, source_dir, **query_kwargs).filter(where)),
            expected,
        )

    return assert_query_result


def test_skill_demand_includes_zero_demand_skills_and_tied_ranks(report):
    zero_demand = [
        (skill, 0, 0.0, 4)
        for skill in ("SQL Server", "C#", "Java", "Statistics", "a/b", "COBOL")
    ]
    report(
        queries.skill_demand,
        [
            ("SQL", 3, 0.75, 1),
            ("Power BI", 1, 0.25, 2),
            ("C++", 1, 0.25, 2),
            *zero_demand,
        ],
    )


def test_role_volume_deduplicates_company_name_variants(report):
    report(
        queries.role_volume,
        [(ANALYST, 2, 1, 0.5, 1), (ADMIN, 1, 0, 0.25, 2), ("Other", 1, 1, 0.25, 2)],
    )


def test_region_share_counts_vacancy_once_per_region(report):
    report(
        queries.region_share,
        [
            ("LATAM", 2, 0.5, 1, 0.5),
            ("USA", 2, 0.5, 1, 0.5),
            ("Unknown", 1, 0.25, 0, 0.0),
        ],
    )


def test_top_skills_break_ties_by_name(report):
    expected = [
        (ANALYST, "LATAM", "SQL", 2),
        (ANALYST, "USA", "SQL", 1),
        (ADMIN, "Unknown", "C++", 1),
    ]
    report(
        queries.top_skills_by_role_region, [(*row, 1.0, 1) for row in expected], top=1
    )


def test_demand_cube_totals_count_distinct_vacancies(report):
    skill_counts = {"SQL": 3, "Power BI": 1, "C++": 1, "None": 1}
    place_counts = {"Peru": 2, "Mexico": 1, "United States": 2, "Unknown": 1}
    expected = [
        (7, "All", "All", "All", 4),
        (0, "SQL", ANALYST, "Peru", 2),
        (0, "Power BI", ANALYST, "Peru", 1),
    ]
    expected += [
        (3, skill, "All", "All", count) for skill, count in skill_counts.items()
    ]
    expected += [
        (6, "All", "All", place, count) for place, count in place_counts.items()
    ]
    report(
        queries.demand_cube,
        expected,
        where="grain IN (3, 6, 7) OR grain = 0 AND place = 'Peru'",
    )


def test_tool_family_share_counts_tool_in_each_of_its_families(report):
    expected = [
        (ANALYST, "language", "SQL", 2, 2, 1.0, 2),
        (ANALYST, "database", "SQL", 2, 2, 1.0, 2),
        (ANALYST, "bi_tool", "Power BI", 1, 1, 1.0, 1),
        (ADMIN, "language", "SQL", 1, 1, 1.0, 0),
        (ADMIN, "language", "C++", 1, 1, 1.0, 0),
        (ADMIN, "database", "SQL", 1, 1, 1.0, 1),
    ]
    report(queries.tool_family_share, expected)


def test_skill_trends_growth_is_null_for_zero_or_missing_baseline(report):
    expected = [
        (JANUARY, "SQL", 2, 1.0, None, None, 1),
        (JANUARY, "Power BI", 1, 0.5, None, None, 2),
        (JANUARY, "C++", 0, 0.0, None, None, 3),
        (FEBRUARY, "SQL", 1, 0.5, 1.0, 0.5, 1),
        (FEBRUARY, "C++", 1, 0.5, 0.0, None, 1),
        (FEBRUARY, "Power BI", 0, 0.0, 0.5, 0.0, 3),
    ]
    report(queries.skill_trends, expected)


def test_role_place_trends_fall_back_to_first_fetch_date(report):
    expected = [
        (JANUARY, ANALYST, "Peru", 2, 1.0, 0),
        (JANUARY, ANALYST, "Mexico", 1, 0.5, 0),
        (JANUARY, ANALYST, "United States", 1, 0.5, 0),
        (FEBRUARY, ADMIN, "Unknown", 1, 1.0, 0),
        (FEBRUARY, "Other", "United States", 1, 1.0, 0),
    ]
    report(queries.role_place_trends, expected)


def test_forecast_follows_linear_fit_clamped_between_zero_and_one(report):
    next_week = date(2024, 2, 12)
    next_year = date(2025, 2, 4)
    expected = [
        ("SQL", next_week, 23 / 39, 2 / 3),
        ("Power BI", next_week, 10 / 39, 1 / 3),
        ("C++", next_week, 35 / 78, 1 / 3),
    ]
    expected += [
        ("SQL", next_year, 0.0, 2 / 3),
        ("Power BI", next_year, 0.0, 1 / 3),
        ("C++", next_year, 1.0, 1 / 3),
    ]
    report(queries.skill_demand_forecast, expected, days_ahead=(7, 365))


def test_skill_pair_lift_includes_vacancies_without_skills(report):
    report(
        queries.skill_pairs,
        [(skill, "SQL", 1, 1.0, 1 / 3, 4 / 3) for skill in ("C++", "Power BI")],
    )


def test_keyword_search_matches_whole_words_and_counts_duplicate_tags(report):
    expected = [
        (1, ANALYST, "Acme, Inc.", 2, True),
        (2, "data analyst (SQL)", "acme inc", 1, True),
        (3, "DBA", None, 2, False),
    ]
    report(queries.vacancy_keyword_search, expected)


def test_listing_spell_ends_when_absent_from_fetch_but_not_on_fetch_gap(report):
    expected = [
        (1, 1, FIRST, FIRST, SECOND, 1),
        (1, 2, THIRD, THIRD, None, 1),
        (2, 1, FIRST, SECOND, THIRD, 2),
        (3, 1, SECOND, THIRD, None, 2),
        (4, 1, THIRD, THIRD, None, 1),
    ]
    report(queries.vacancy_listing_spells, expected)


def test_turnover_distinguishes_relisted_new_and_edited_vacancies(report):
    report(
        queries.vacancy_turnover,
        [(FIRST, 2, 2, 0, 0, 0), (SECOND, 2, 1, 0, 1, 0), (THIRD, 3, 1, 1, 1, 1)],
    )


def test_salary_by_role_counts_unparseable_salaries(report):
    report(
        queries.salary_by_role,
        [(ANALYST, "USD", 2, 82_000.0, 82_000.0), (ADMIN, "unreadable", 1, None, None)],
    )


def test_merged_skill_demand_deduplicates_openings_across_boards(report):
    report(
        queries.merged_skill_demand, [("SQL", 2, 1, 2 / 3, 1), ("Java", 1, 0, 1 / 3, 2)]
    )


def test_merged_opening_includes_places_from_all_listings(report):
    both_boards = (1, 0, 1, 1 / 3)
    only_global = (1, 0, 0, 1 / 3)
    only_regional = (1, 1, 0, 1 / 3)
    expected = [
        ("role", ADMIN, "All", *both_boards),
        ("role", ANALYST, "All", *only_global),
        ("role", "Other", "All", *only_regional),
        ("region", "All", "LATAM", 2, 1, 1, 2 / 3),
        ("region", "All", "Unknown", *only_global),
        ("place", "All", "Peru", 2, 1, 1, 2 / 3),
        ("place", "All", "Mexico", *both_boards),
        ("place", "All", "Unknown", *only_global),
        ("role_region", ADMIN, "LATAM", *both_boards),
        ("role_region", ANALYST, "Unknown", *only_global),
        ("role_region", "Other", "LATAM", *only_regional),
        ("role_place", ADMIN, "Peru", *both_boards),
        ("role_place", ADMIN, "Mexico", *both_boards),
        ("role_place", ANALYST, "Unknown", *only_global),
        ("role_place", "Other", "Peru", *only_regional),
    ]
    report(queries.merged_role_regions, expected)


def test_archive_uses_latest_records_per_month(report):
    expected = [(JANUARY, "SQL", 3, 3, 1.0, 1), (FEBRUARY, "SQL", 2, 1, 0.5, 1)]
    expected += [
        (JANUARY, skill, 1, 1, 1 / 3, 2) for skill in ("Power BI", "COBOL", "C++")
    ]
    expected += [(FEBRUARY, skill, 1, 0, 0.25, 2) for skill in ("Power BI", "Java")]
    report(ingest.vacancy_archive_update, expected)


def test_schema_drift_distinguishes_numeric_strings_nulls_and_missing_keys(report):
    fields = [
        ("id", "number", 1, 0.5),
        ("id", "string", 1, 0.5),
        ("perks", "null", 1, 0.5),
        ("title", "string", 2, 1.0),
    ]
    expected = [
        ("global_board", *field, datetime(2024, 2, 20), datetime(2024, 2, 20))
        for field in fields
    ]
    report(
        ingest.payload_schema_drift,
        expected,
        where="field IN ('id', 'perks', 'title', 'name')",
    )
