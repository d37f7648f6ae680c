import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtally.llm import shards, substring_dedup
from fundtally.llm.substring_dedup import find_factors, remove_repeated_passages
from fundtally.llm.word_arrays import Words
from tests.compare import sort_rows, get_query_plan, rows, to_tuples
from tests.llm import brute_force, corpora


def factorize_texts(texts, min_words):
    words = Words(pa.array(texts, pa.large_string()))
    return list(find_factors(words, np.arange(len(texts)), min_words))


def make_overlapping_documents():
    """Build documents from passages of a few sources, with lengths around the match threshold."""
    rng = random.Random(4)
    sources = [corpora.words(seed, 500) for seed in range(20, 24)]

    def sample_passage():
        start = rng.randrange(480)
        length = rng.choice([3, 12, 13, 14, 30, 200])
        return rng.choice(sources)[start : start + length]

    texts = [
        "\n".join(" ".join(sample_passage()) for _ in range(rng.randint(1, 6)))
        for _ in range(150)
    ]
    return list(zip(rng.sample(range(100, 9000), 150), texts))


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(st.text("ab", max_size=30).map(" ".join), max_size=6),
    n=st.integers(1, 6),
)
def test_factors_cover_exactly_the_ngrams_seen_in_earlier_texts(texts, n):
    covered = {
        index
        for start, end, _ in factorize_texts(texts, n)
        for index in range(start, end)
    }
    remaining_words = [
        word
        for index, word in enumerate(" ".join(texts).split())
        if index not in covered
    ]
    expected = brute_force.remove_duplicate_passages(list(enumerate(texts)), n)
    assert remaining_words == " ".join(row[3] for row in expected).split()


def test_finds_match_across_factor_boundary():
    assert factorize_texts(["a b c d", "c d e", "a b c d e f"], 3) == [
        (7, 11, 0),
        (9, 12, 4),
    ]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(substring_dedup, "window_hashes", lambda hashes, _: hashes * 0)
    assert factorize_texts(["a b c d", "a b x y z"], 3) == []


@pytest.mark.parametrize(
    ("min_words", "shard_bytes", "direct"),
    [(13, 15_000, 999), (13, 30_000, 4), (2, 10**6, 999)],
)
def test_deduplication_matches_brute_force(
    spark, monkeypatch, min_words, shard_bytes, direct
):
    monkeypatch.setattr(shards, "MAX_DIRECT_SHARDS", direct)
    docs = make_overlapping_documents() + corpora.pairs(
        corpora.make_edge_case_documents()
    )
    input_df = corpora.with_conflicting_columns(corpora.make_documents_df(spark, docs))
    result_df = remove_repeated_passages(input_df, min_words, shard_bytes).drop("spans")
    assert rows(result_df) == sort_rows(
        brute_force.remove_duplicate_passages(docs, min_words)
    )


def test_spans_reference_earlier_document_and_texts_are_shuffled_once(spark):
    docs = dict(make_overlapping_documents())
    result_df = remove_repeated_passages(
        corpora.make_documents_df(spark, docs.items()), shard_bytes=15_000
    )
    result_df = result_df.selectExpr("doc_id", "inline(spans)")
    spans = to_tuples(result_df.toArrow())
    assert spans
    for doc_id, start, end, source_id in spans:
        assert source_id < doc_id and end - start >= 13
        assert " ".join(docs[doc_id].split()[start:end]) in " ".join(
            docs[source_id].split()
        )
    final_plan = get_query_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("MapInArrow pack") == final_plan.count("_look_up") == 1
