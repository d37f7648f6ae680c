"""Tests for the predefined queries and the corpus pipeline, run on Parquet input tables."""

import os
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fundtally.llm import queries, queries_sql
from fundtally.workspace import save
from tests.compare import assert_matches_sql, rows
from tests.llm import brute_force, corpora

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
EXACT_QUERIES = [
    "near_copy_groups",
    "repeated_passages",
    "exact_copies",
    "archive_round_trip",
]
OTHER_QUERIES = [
    "rule_verdicts",
    "personal_data",
    "source_mix",
    "toxicity_scores",
    "quality_scores",
]

needs_vocabulary = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR does not name the vocabularies",
)


def write_tables(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_queries_match_reference_sql(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    report_df = getattr(queries, name)(spark, data_dir)
    assert_matches_sql(report_df, data_dir, getattr(queries_sql, name.upper()))


@pytest.mark.parametrize("name", EXACT_QUERIES + OTHER_QUERIES)
def test_queries_return_no_rows_for_empty_tables(spark, tmp_path, name):
    assert rows(getattr(queries, name)(spark, write_tables(tmp_path))) == []


@pytest.mark.parametrize(
    ("report", "label", "least"),
    [
        (queries.toxicity_scores, "toxic", 0.975),
        (queries.quality_scores, "quality", 0.99),
    ],
)
def test_classifiers_meet_minimum_accuracy_on_holdout_set(
    spark, data_root, report, label, least
):
    data_dir = str(data_root / "sf0.1")
    scored_df = report(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    holdout = rows(scored_df.filter("held_out"), "doc_id", "predicted", label)
    assert all(zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id, _, _ in holdout)
    assert (
        sum(predicted == actual for _, predicted, actual in holdout)
        >= least * len(holdout)
        > 500
    )


def test_training_sample_excludes_holdout_set(spark, tmp_path):
    docs = [(n, str(n)) for n in range(50)]
    labels = [(n, 1, 1) for n in range(50)]
    data_dir = write_tables(tmp_path, documents=docs, labels=labels)
    training_texts = [text for _, text in docs if zlib.crc32(text.encode()) % 5]
    assert (
        queries.load_training_sample(spark, data_dir, "toxic").texts == training_texts
    )


@needs_vocabulary
def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The insult is synthetic test data.
    extra_docs = [
        (20, corpora.prose(20) + " You idiot.", "a"),
        (21, corpora.prose(21), "b"),
    ]
    extra_docs += [(22, corpora.replace_random_words(corpora.prose(21), 1, 0), "a")]
    data_dir = write_tables(
        tmp_path, documents=corpora.make_edge_case_documents() + extra_docs
    )
    input_df = corpora.with_conflicting_columns(
        queries.read_table(spark, data_dir, "documents")
    )
    stage_dfs = [input_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(save(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])

    ids = [[doc_id for (doc_id,) in rows(df, "doc_id")] for df in stage_dfs]
    assert ids[1] == [doc_id for doc_id in ids[0] if doc_id != 20]
    assert ids[2] == [2, 3, 4, 5, 6, 8, 8, 9, 10, 21, 22, 2**62]
    assert ids[3] == [2, 3, 4, 6, 8, 8, 9, 10, 21]
    assert set(ids[4]) <= set(ids[3]) and ids[4].count(21) == 3
    expected_hashes = [
        (n, brute_force.sha256(text))
        for n, text in rows(stage_dfs[4], "doc_id", "text")
    ]
    assert rows(stage_dfs[5], "doc_id", "decoded_sha256") == sorted(expected_hashes)


@needs_vocabulary
def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(tmp_path))) == []
