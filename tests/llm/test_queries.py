"""Test queries on sample tables against SQL or brute-force references, and check native plans have no Python nodes."""

from hashlib import sha256
from zlib import crc32

import pytest

from tests.builders import forbid_in_plans, read_rows
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm import brute_force
from waymark.llm import queries
from waymark.sql_definitions import get_sql_definition

FORBIDDEN_PLAN_NODES = (
    "Python",
    "Arrow",
    "Pandas",
    "ExistingRDD",
    "Cartesian",
    "NestedLoop",
)


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
        )
    )


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.benchmark_overlap])
def test_native_query_matches_sql_definition(spark, sample_dir, query):
    with forbid_in_plans(*FORBIDDEN_PLAN_NODES) as check_plan:
        assert_matches_sql(
            check_plan(query(spark, sample_dir)),
            get_sql_definition(query.__name__),
            sample_dir,
        )


def test_quality_metrics_match_sql_definition_without_shuffle(spark, sample_dir):
    with forbid_in_plans(
        *FORBIDDEN_PLAN_NODES, "Exchange", "Aggregate", "Join"
    ) as check_plan:
        verdicts = check_plan(queries.quality_verdicts(spark, sample_dir))
    assert_matches_sql(
        verdicts.drop("kept", "failed"),
        get_sql_definition("quality_measures"),
        sample_dir,
    )


def test_shard_slots(spark, sample_dir, texts):
    with forbid_in_plans(*FORBIDDEN_PLAN_NODES) as check_plan:
        rows = collect_sorted_rows(check_plan(queries.shard_slots(spark, sample_dir)))
    assert [row[:4] for row in rows] == [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert all(new_shard in (shard, 8) for *_, shard, _, new_shard in rows)


def test_repeated_bytes(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for (doc_id, text), (spans, retained) in zip(
            texts.items(), brute_force.remove_repeated_spans(texts.values(), 200)
        )
    ]
    assert collect_sorted_rows(queries.repeated_bytes(spark, sample_dir)) == expected


def test_personal_data(spark, sample_dir, texts):
    for row in queries.personal_data(spark, sample_dir).collect():
        spans = brute_force.find_base_pii_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in brute_force.BASE_PATTERNS
        )
        assert row.base_sha256 == sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)


def test_token_totals_match_packed_pieces(spark, sample_dir, texts, encode):
    counts = {doc_id: len(encode(text)) for doc_id, text in texts.items()}
    totals = collect_sorted_rows(
        queries.token_totals(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert totals == [(doc_id, count, count > 1024) for doc_id, count in counts.items()]
    packed_totals = (
        queries.packed_pieces(spark, sample_dir).groupBy("doc_id").sum("length")
    )
    assert collect_sorted_rows(packed_totals) == [
        (doc_id, count + 1) for doc_id, count in counts.items()
    ]


def test_page_texts_contain_only_article_text(spark, sample_dir):
    pages = {row["page_id"]: row["html"] for row in read_rows(sample_dir, "pages")}
    for row in queries.page_texts(spark, sample_dir).collect():
        assert (row.text, row.n_chars) == (
            brute_force.extract_article_text(pages[row.page_id]),
            len(row.text),
        )
