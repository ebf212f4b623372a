"""Test URL filtering against a brute-force check of every rule on every URL. All URLs are synthetic."""

from random import Random

from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import corpus, rows_match
from waymark.llm.url_filter import ALLOW, BLOCK, classify_urls

PAGE_SCHEMA = "page_id bigint, url string"
RULE_SCHEMA = "verdict string, host string, path string"


def test_nested_rules_and_edge_case_urls_match_brute_force(spark, splitting):
    rng = Random(1)

    def generate_host() -> str:
        return ".".join(
            rng.choices(["a", "b", "a-b", "ab", "é", ""], k=rng.randint(0, 3)) + ["net"]
        )

    def generate_path() -> str:
        return "".join(rng.choices(["/", "/en", "/e", "n", "/🎉"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice([ALLOW, BLOCK]), generate_host(), generate_path())
        for _ in range(120)
    ]
    urls = [
        f"http://{generate_host()}/{generate_path()}{rng.choice(['', '?a=/en', '#/en'])}"
        for _ in range(400)
    ]
    urls += [
        None,
        "",
        *"net/ :// x://? x://A.NET x://É.net/ x://a.net:80/ x://anet/ a/?b=c://a.net/".split(),
    ]
    urls += ["http://a.net/en/"] * 200 + [
        "http://" + "a." * 50_000 + "net/" + "n" * 100_000
    ]
    pages = corpus(spark, [(None, url) for url in urls], PAGE_SCHEMA)

    classified_df = classify_urls(pages, make_df(spark, RULE_SCHEMA, rules))
    assert classified_df.columns == [*pages.columns, "host", "path", "rule", "verdict"]
    expected = [(url, *brute_force.classify_url(url, rules), "mine") for url in urls]
    assert rows_match(
        classified_df.select(
            "url", "host", "path", "rule", "verdict", "_salt"
        ).collect(),
        expected,
    )


def test_tie_breaking_and_rules_with_null_fields(spark):
    rules = [
        (ALLOW, "ORG", "/en"),
        (BLOCK, "a.org", "/"),
        (ALLOW, "com", None),
        (BLOCK, "com", ""),
        (None, "net", "/"),
    ]
    pages = make_df(
        spark,
        PAGE_SCHEMA,
        [
            (1, "x://a.org/en"),
            (2, "x://b.org/en"),
            (3, "x://com"),
            (4, "x://net/"),
            (5, None),
        ],
    )
    classified_df = classify_urls(
        pages,
        make_df(spark, RULE_SCHEMA, [*rules, (ALLOW, None, "")]),
        default="review",
    )
    assert collect_sorted_rows(classified_df, "page_id", "rule", "verdict") == [
        (1, "a.org/", BLOCK),
        (2, "org/en", ALLOW),
        (3, "com", BLOCK),
        (4, None, "review"),
        (5, None, "review"),
    ]


def test_handles_empty_rules_or_pages(spark):
    assert collect_sorted_rows(
        classify_urls(
            make_df(spark, PAGE_SCHEMA, [(1, "x://a/")]),
            make_df(spark, RULE_SCHEMA, []),
        ),
        "verdict",
    ) == [(ALLOW,)]
    assert classify_urls(
        make_df(spark, PAGE_SCHEMA, []),
        make_df(spark, RULE_SCHEMA, [(BLOCK, "a", "/")]),
    ).isEmpty()
