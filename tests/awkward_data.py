"""Small synthetic source tables with a high rate of edge cases.

Values are sampled from short lists, so ties, duplicates, boundary values, near misses and nulls occur in many
combinations. The data is skewed: one customer, project, document and agency each account for about a third of
their rows. The malformed JSON and HTML are intentional.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.builders import write_tables
from waymark.plans.cycles.as_of import CHANGE_LOG_KEYS
from waymark.sources.catalog import SCHEMAS

# The first four straddle Mexico City's DST fall-back; the others include gaps of whole weeks or 90 days.
EDGE_CASE_TIMESTAMPS = [
    *(
        datetime(2022, 10, 30, hour, minute)
        for hour, minute in ((6, 10), (6, 30), (7, 10), (7, 30))
    ),
    *(
        datetime(2021, 12, 1, 18) + timedelta(days=days)
        for days in (0, 1, 7, 14, 28, 31, 90, 91, 200, 382)
    ),
    datetime(2021, 12, 15, 18, 0, 0, 1),
    datetime(2022, 1, 1, 3),
    datetime(2022, 12, 18),
    datetime(2022, 12, 30),
]
LOAD_TIMESTAMPS = [
    datetime(*parts)
    for parts in (
        (2021, 12, 2, 18),
        (2022, 6, 1),
        (2022, 12, 1),
        (2023, 1, 1),
        (2023, 2, 1),
    )
]
FETCH_TIMESTAMPS = [
    datetime(2024, *parts)
    for parts in ((1, 8, 6), (1, 8, 18), (2, 5, 6), (4, 1, 6), (7, 1, 0), (12, 2, 6))
]
SIZES = [None, Decimal("0.00"), Decimal("100.50"), Decimal("2500.00"), Decimal("-3.00")]
REQUEST_JSON = '{"type": "newProduct"}'
MALFORMED_JSON = [
    None,
    "",
    "[]",
    "7",
    REQUEST_JSON[:-1],
    f"{REQUEST_JSON} x",
    REQUEST_JSON.replace('"', "'"),
    "{}{}",
]
TERMS = [
    ("sql", "skill", "SQL", "language"),
    ("sql server", "skill", "SQL Server", "database"),
    ("t sql", "skill", "SQL", "database"),
    ("power bi", "skill", "Power BI", "bi_tool"),
    ("c++", "skill", "C++", "language"),
    ("c#", "skill", "C#", "language"),
    ("java", "skill", "Java", "language"),
    ("estadística", "skill", "Statistics", "method"),
    ("a b testing", "skill", "a/b", "method"),
    ("cobol", "skill", "COBOL", "language"),
    ("data analyst", "role", "Data Analyst", "analysis"),
    ("data engineer", "role", "Data Engineer", "engineering"),
    ("data engineer lead", "role", "Team Lead", "management"),
    ("dba", "role", "Database Administrator", "engineering"),
    ("u s", "place", "United States", "USA"),
    ("méxico", "place", "Mexico", "LATAM"),
    ("mexico", "place", "Mexico", "North America"),
    ("new mexico", "place", "United States", "USA"),
    ("peru", "place", "Peru", "LATAM"),
    ("java", "place", "Indonesia", "Asia-Pacific"),
    ("日本", "place", "Japan", "Asia-Pacific"),
]


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    """Write all source tables to ``data_dir`` and return its path."""
    rng = Random(seed)
    tables = _generate_crm_tables(rng) | _generate_job_tables(rng)
    return write_tables(
        data_dir, **tables, crm_changes=_changes(rng, tables), job_terms=TERMS
    )


def _changes(rng: Random, tables: dict[str, list]) -> list[dict]:
    """Generate change log records, each combining one source row's key with another row's non-key values."""
    changes = []
    for source, key_columns in CHANGE_LOG_KEYS.items():
        column_names = [column.split()[0] for column in SCHEMAS[source].split(", ")]
        for _ in range(15):
            key_row, value_row = (
                dict(zip(column_names, row)) for row in rng.choices(tables[source], k=2)
            )
            before_image = value_row | {name: key_row[name] for name in key_columns}
            if source == "crm_macros":
                before_image["macro_attributes"] = before_image.pop("attributes")
            operation = rng.choice(["insert", "update", "delete"])
            loaded_at = rng.choice(LOAD_TIMESTAMPS)
            changes.append(
                before_image
                | {"source": source, "operation": operation, "loaded_at": loaded_at}
            )
    # The last load deletes the only account of a customer with leads.
    changes.append(
        {
            "source": "crm_main",
            "operation": "delete",
            "loaded_at": LOAD_TIMESTAMPS[-1],
            "main_id": 99,
            "macro_id": 41,
        }
    )
    return [
        change | {"change_id": change_id} for change_id, change in enumerate(changes)
    ]


def _generate_crm_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def sample_skewed_id(max_id: int) -> int | None:
        return choice(
            [1] * 7 + [None, max_id + 1] + rng.choices(range(1, max_id + 1), k=12)
        )

    def generate_json(**field_options: list) -> str | None:
        values = {
            key: choice(options)
            for key, options in field_options.items()
            if rng.random() < 0.85
        }
        return (
            json.dumps(values, indent=choice([None, 1]))
            if rng.random() < 0.92
            else choice(MALFORMED_JSON)
        )

    def sample_loaded_at() -> datetime:
        return choice(LOAD_TIMESTAMPS[:2] * 4 + LOAD_TIMESTAMPS)

    def generate_customer_json() -> str | None:
        owners = [7, "7", " 8 ", -9, "", "none", "\t7", 7.0, 2**63, None]
        return generate_json(
            salesOwner=owners,
            segment=["home", "shop", "", None, 3],
            channel=["web", "all", None],
        )

    def generate_document_json(doc_type: str | None) -> str | None:
        proposal_refs = ["P1", " P2 ", "P3", "P4", "p1", "\tP1", "", None] + [None] * (
            0 if doc_type == "signing" else 40
        )
        sizes = [
            0.25,
            "0.0000005",
            -0.0000005,
            " 1.5e-2 ",
            ".5",
            "+2.",
            3,
            "0,52",
            "",
            "1e12",
            True,
            [1],
            None,
        ]
        return generate_json(
            type=["newProduct"] * 9 + ["NewProduct", {"type": "newProduct"}],
            customerInterested=["no", "yes", "yes", "yes", "No", "no ", False, None],
            ProposalId=proposal_refs,
            someAttributes=sizes,
        )

    stage_types = ["postSales"] * 5 + ["deliveryStage"] * 5 + ["PostSales", None]
    stages = [
        (
            row_id,
            sample_skewed_id(40),
            choice(stage_types),
            choice(EDGE_CASE_TIMESTAMPS),
            sample_loaded_at(),
        )
        for row_id in range(1, 501)
    ]
    doc_types = [
        "documentation",
        "signing",
        "callReport",
        "schedule",
        "validation",
        "completion",
        "designAttributes",
    ]
    doc_stages = [
        choice(stages) if rng.random() < 0.97 else (choice([None, 999]), None)
        for _ in range(4500)
    ]
    docs = []
    for row_id, stage in enumerate(doc_stages, start=1):
        doc_type = choice(
            doc_types * 2 + ["documentation", "signing"] * 2 + ["custom", "photo", None]
        )
        name = choice(["Form"] * 9 + ["Termination", "termination", None])
        state = choice(
            [
                "approved",
                "rejected",
                "submitted",
                "resubmitted",
                "draft",
                "Approved",
                None,
            ]
        )
        docs.append(
            (
                row_id,
                stage[0],
                doc_type,
                name,
                state,
                generate_document_json(doc_type),
                sample_loaded_at(),
            )
        )

    event_types = [
        f"document_{name}"
        for name in ["approval"] * 4 + ["submission"] * 2 + ["review", "rejection"]
    ]
    events = []
    for _ in range(14000):
        doc_id = sample_skewed_id(len(docs))
        use_doc_customer = doc_id and doc_id <= len(docs) and rng.random() < 0.85
        macro_id = (
            doc_stages[doc_id - 1][1] if use_doc_customer else sample_skewed_id(40)
        )
        events.append(
            (
                doc_id,
                macro_id,
                choice([*event_types, None]),
                choice(EDGE_CASE_TIMESTAMPS),
                sample_loaded_at(),
            )
        )

    services = ["a.project.b"] * 4 + [
        "x,a.project.b",
        "aXprojectXb",
        "a.Project.b",
        None,
    ]
    local_timestamps = [
        None,
        *(
            timestamp - timedelta(hours=hours)
            for timestamp in EDGE_CASE_TIMESTAMPS
            for hours in (6, 0)
        ),
    ]
    proposal_ids = ["P1", "P2", "P3", "P1, P1", "", None]
    return {
        "crm_macros": [(row_id, generate_customer_json()) for row_id in range(1, 39)],
        "crm_main": [
            (1, 1, 1, 1),
            *(
                (
                    row_id,
                    choice([*range(1, 41), None]),
                    sample_skewed_id(90),
                    choice([None, *range(200)]),
                )
                for row_id in range(2, 80)
            ),
        ],
        "crm_stages": stages,
        "crm_docs": docs,
        "crm_status": events,
        "crm_proposals": [
            ("P1", SIZES[2]),
            ("P2", SIZES[1]),
            ("P3", None),
            ("", SIZES[3]),
        ],
        "crm_contracts": [
            (
                row_id,
                choice(proposal_ids),
                sample_skewed_id(40),
                choice([True, False, None]),
            )
            for row_id in range(200)
        ],
        "crm_project_history": [
            (
                sample_skewed_id(90) or 1,
                sample_skewed_id(120),
                choice(SIZES),
                choice(["current", "overdue", None]),
                choice(EDGE_CASE_TIMESTAMPS),
            )
            for _ in range(500)
        ],
        "crm_deliveries": [
            (sample_skewed_id(80), choice(services), choice(local_timestamps))
            for _ in range(500)
        ],
    }


def _generate_job_tables(rng: Random) -> dict[str, list]:
    choice = rng.choice
    fragments = [
        *(
            "SQL",
            "sql-server",
            "T/SQL",
            "Power&nbsp;BI",
            "<b>power</b> <i>bi</i>",
            "C++",
            "c#,",
            "Java.",
            "mysql",
        ),
        *(
            "ESTADÍSTICA",
            "estadistica",
            "A/B testing",
            "data",
            "databases",
            '<a title="java">',
            "&sql;",
            "& sql ;",
        ),
        *("1 < 2", '"quoted"', "back\\slash\\", "line\r\nbreak\r", "\n", "🎉", "  "),
    ]
    titles = ["Data Analyst"] * 3 + [
        "data-analyst ",
        "DBA / Data Engineer",
        "Data Engineer Lead (SQL)",
    ]
    titles += ["Chef", "--", "", None]
    tags = [
        "SQL",
        "power",
        "bi",
        "Power BI",
        "jaba",
        "jav",
        "javas",
        "estadistica",
        "sq",
        "Data",
        "data",
    ]
    tags += [" ", "", None]

    def generate_posting() -> dict:
        url = f"https://jobs.example/{rng.randrange(120)}" + choice(["", "?a", "?b?c"])
        return {
            "url": choice([url] * 5 + ["?a", "", None]),
            "title": choice(titles),
            "company": choice(
                [
                    "Busy Agency",
                    "busy  agency!",
                    f"Firm {rng.randrange(30)}",
                    "Ñandú",
                    "&",
                    None,
                ]
            ),
            "tags": choice([rng.choices(tags, k=rng.randrange(5))] * 5 + [None]),
            "job_type": choice(["full_time", " ", "", None]),
            "work_mode": choice(
                ["remote", " REMOTE ", "\tremote", "remote-first", None]
            ),
            "location": choice(
                [
                    "U.S. only",
                    "New Mexico",
                    "MÉXICO / Peru",
                    "Java, 日本",
                    "Mars",
                    "",
                    None,
                ]
            ),
            "salary": choice(
                [
                    "$40.5/hour",
                    "$50-75K",
                    "USD 9,000 a month",
                    "€90k",
                    "$0",
                    "null",
                    "\\N",
                    "#1",
                    "",
                    None,
                ]
            ),
            "description": choice(
                [" ".join(rng.choices(fragments, k=rng.randrange(9)))] * 8 + [None]
            ),
        }

    postings = []
    for job_id in range(1, 151):
        content = generate_posting() | {
            "published_at": choice(
                [None, datetime(2023, 12, 31, 23, 59, 59, 999999), *FETCH_TIMESTAMPS]
            )
        }
        for fetched_at in sorted(
            rng.sample(FETCH_TIMESTAMPS, rng.randint(1, len(FETCH_TIMESTAMPS)))
        ):
            content = content | dict(
                rng.sample(list(generate_posting().items()), choice([0, 0, 1]))
            )
            postings += [
                content | {"job_id": job_id, "fetched_at": fetched_at}
            ] * choice([1, 1, 2])

    def generate_payload_record(is_regional: bool):
        numeric_id = rng.randrange(100, 260)
        job_id = choice(
            [numeric_id] * 12
            + [
                str(numeric_id),
                f"0{numeric_id}",
                f" {numeric_id}",
                "",
                float(numeric_id),
                2**63,
                True,
                None,
            ]
        )
        published_at = f"2024-10-{choice(range(1, 30, 7)):02}T12:00:00" + choice(
            ["", "", "Z", "-03:00", ".000001+00:00"]
        )
        published_at = choice(
            [published_at] * 12 + ["2024-02-30T00:00:00", "today", "", 2024, None]
        )
        fields = generate_posting()
        if is_regional:
            employer = choice([{"name": fields["company"]}] * 8 + ["Busy Agency", None])
            fields = {
                "ref": job_id,
                "headline": fields["title"],
                "employer": employer,
                "created": published_at,
            } | {
                "place": {"country": fields["location"]},
                "summary": fields["description"],
            }
        else:
            fields |= {"id": job_id, "published_at": published_at}
            fields |= choice(
                [{}] * 6
                + [
                    {"salary": 90000},
                    {"tags": '["SQL"]'},
                    {"Title": "x", "a.b": {"c": [False]}},
                ]
            )
        fields = {key: value for key, value in fields.items() if rng.random() < 0.97}
        return choice([fields] * 30 + [None, 7, [fields], json.dumps(fields), {}])

    invalid_bodies = [
        None,
        " \n",
        "<html>down</html>",
        '{"jobs": [{"id": 1}',
        '{"jobs": "[]"}',
        '{"jobs": {"id": 1}}',
        "[]",
    ]
    payloads = []
    for payload_id in rng.sample(range(1000), 160):
        source = choice(
            ["global_board"] * 12 + ["regional_board"] * 7 + ["other_board"]
        )
        is_regional = source == "regional_board"
        page = {
            "results" if is_regional else "jobs": [
                generate_payload_record(is_regional) for _ in range(rng.randrange(9))
            ]
        }
        body = json.dumps(
            page, indent=choice([None, 2]), ensure_ascii=choice([True, False])
        )
        payloads.append(
            (
                payload_id,
                source,
                choice(FETCH_TIMESTAMPS),
                choice([body] * 40 + [body + "]", *invalid_bodies]),
            )
        )
    return {"job_postings": postings, "job_payloads": payloads}
