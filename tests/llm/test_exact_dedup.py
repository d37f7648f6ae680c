import pytest
from pyspark.sql.functions import length

from fundtally.llm import exact_dedup
from tests.compare import sort_rows, get_query_plan, rows
from tests.llm import corpora

DOCS = corpora.make_edge_case_documents() + [
    (100 + n, f"text {n % 3}", "a") for n in range(300)
]
HASH_FUNCTIONS = [exact_dedup.sha256, lambda text: length(text) % 2]


def get_duplicate_ids(text):
    return [doc_id for doc_id, doc_text, _ in DOCS if (doc_text or "") == (text or "")]


def get_canonical_id(text):
    return max(doc_id for doc_id in get_duplicate_ids(text) if doc_id is not None)


@pytest.mark.parametrize("digest", HASH_FUNCTIONS, ids=["sound", "colliding"])
def test_canonical_id_is_max_id_in_duplicate_group(spark, digest):
    docs_df = corpora.with_conflicting_columns(
        corpora.make_documents_df(spark, DOCS, partitions=7)
    )
    result = exact_dedup.find_duplicate_texts(docs_df, salts=3, digest=digest).drop(
        "digest"
    )
    expected = [
        (
            n,
            get_canonical_id(text),
            len(get_duplicate_ids(text)),
            n == get_canonical_id(text),
        )
        for n, text, _ in DOCS
    ]
    assert rows(result) == sort_rows(expected)


@pytest.mark.parametrize("digest", HASH_FUNCTIONS, ids=["sound", "colliding"])
def test_dedup_keeps_one_unmodified_row_per_text(spark, digest):
    docs_df = corpora.with_conflicting_columns(
        corpora.make_documents_df(spark, DOCS, partitions=7)
    )
    deduped_df = exact_dedup.drop_duplicate_texts(docs_df, salts=3, digest=digest)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = {doc for doc in DOCS if doc[0] == get_canonical_id(doc[1])}
    assert rows(deduped_df, "doc_id", "text", "source") == sort_rows(expected)


def test_dedup_handles_ties_and_nulls(spark):
    docs = [
        (5, None, "a"),
        (4, "", "a"),
        (1, "x", "a"),
        (1, "x", "b"),
        (None, "y", "a"),
    ]
    deduped_df = exact_dedup.drop_duplicate_texts(
        corpora.make_documents_df(spark, docs)
    )
    assert rows(deduped_df) == [(None, "y", "a"), (1, "x", "b"), (5, None, "a")]


def test_plan_partially_aggregates_before_each_shuffle_without_python_udfs(spark):
    docs_df = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_query_plan(exact_dedup.drop_duplicate_texts(docs_df))
    assert plan.count("Exchange") == plan.count("partial_max_by") == 2
    assert "Python" not in plan and "Arrow" not in plan
