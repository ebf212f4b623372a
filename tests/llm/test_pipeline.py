"""Pipeline tests on a synthetic corpus with one case per stage. The email address is also synthetic."""

from array import array

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import Stopped, make_arrow_table, stop_at_commit
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import corpus, prose, generate_quoted_near_duplicates

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUOTE = prose(9, 20)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        make_arrow_table("item_id bigint, text string", [(1, QUOTE)]),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_applies_all_stages_and_resumes_after_interruption(spark, folder, encode):
    texts = [
        prose(0),
        None,
        prose(1).upper(),
        f"{prose(0)} again",
        f"{prose(2)} {QUOTE}",
        f"{prose(3)} jo@example.com",
    ]
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, enumerate(texts)),
        f"{folder}/documents.parquet",
    )
    with stop_at_commit("personal_data"), pytest.raises(Stopped):
        corpus_pipeline.run(spark, folder, f"{folder}/target")
    tokens_by_doc = {}
    for doc_id, _, ids in collect_sorted_rows(
        corpus_pipeline.run(spark, folder, f"{folder}/target"), "doc_id", "start", "ids"
    ):
        tokens_by_doc[doc_id] = tokens_by_doc.get(doc_id, []) + array("I", ids).tolist()
    assert tokens_by_doc == {
        0: [*encode(prose(0)), 1],
        5: [*encode(f"{prose(3)} [EMAIL]"), 1],
    }


@pytest.mark.parametrize(
    "name, kept", list(zip(dict(corpus_pipeline.PIPELINE_STAGES), (3, 4, 5, 5)))
)
def test_stage_preserves_schema_and_handles_edge_cases(spark, folder, name, kept):
    stage = dict(corpus_pipeline.PIPELINE_STAGES)[name]
    docs = corpus(
        spark,
        [(None, None), (1, ""), (2, prose(2)), (2, prose(2)), (None, prose(3, 50_000))],
        DOCUMENT_SCHEMA,
    )
    result_df = stage(spark, docs, folder)
    assert (result_df.dtypes, len(result_df.collect())) == (docs.dtypes, kept)
    assert stage(spark, corpus(spark, [], DOCUMENT_SCHEMA), folder).isEmpty()


def test_keeps_one_near_duplicate_when_quoted_by_longer_text(spark, tmp_path):
    stage = dict(corpus_pipeline.PIPELINE_STAGES)["near_duplicates"]
    deduplicated_df = stage(
        spark,
        corpus(spark, list(enumerate(generate_quoted_near_duplicates()))),
        str(tmp_path),
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,), (50,), (150,)]
