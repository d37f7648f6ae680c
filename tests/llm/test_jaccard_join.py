import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtally.llm import count_tree
from fundtally.llm.jaccard_join import JaccardJoin
from fundtally.llm.word_arrays import mix64
from fundtally.operators import skew
from tests.compare import sort_rows, rows
from tests.llm import brute_force, corpora

THREE_QUARTERS = Fraction(3, 4)


def make_token_sets(sets):
    sizes = np.array([len(tokens) for tokens in sets])
    tokens = np.array([token for tokens in sets for token in tokens], np.uint64)
    return count_tree.TokenSets(mix64(tokens), sizes, sizes)


def make_near_duplicate_clusters():
    """Build clusters straddling the threshold, a chain of overlapping texts and truncated copies."""
    texts = []
    for seed in range(3):
        base_text = corpora.prose(10 + seed, 100)
        texts += [
            corpora.replace_random_words(base_text, n % 4, f"{seed} {n}")
            for n in range(seed, 40)
        ]
        texts += [
            " ".join(base_text.split()[:length]) for length in (30, 60, 76, 77, 90)
        ]
    chain_words = corpora.words(5, 400)
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 7)]
    return list(zip(random.Random(1).sample(range(100, 9000), len(texts)), texts))


@settings(max_examples=150, deadline=None, database=None)
@given(
    sets=st.lists(
        st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=60
    ),
    threshold=st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_count_tree_pairs_match_brute_force(sets, threshold):
    mask = np.ones(len(sets), bool)
    pairs = count_tree.find_similar_pairs(
        make_token_sets(sets), mask, mask, threshold, spanning=False
    )
    assert sorted(pair[:2] for pair in pairs) == sorted(
        brute_force.jaccard_edges(sets, threshold)
    )


def test_bound_alone_prunes_disjoint_sets_in_deep_tree():
    sets = make_token_sets([range(100 * n, 100 * n + 100) for n in range(600)])
    vectors = count_tree.build_count_vectors(sets)
    mask = np.ones(600, bool)
    tree = count_tree.CountTree(vectors, sets.sizes, np.arange(600))
    results = [tree.search(vector, 100, Fraction(9, 10), mask) for vector in vectors]
    assert all(i in candidates for i, candidates in enumerate(results))
    assert sum(map(len, results)) < 600 * 30


def test_spanning_mode_emits_n_minus_one_edges_per_cluster():
    sets = make_token_sets([{*range(50), 100 + n} for n in range(500)])
    mask = np.ones(500, bool)
    edges = count_tree.find_similar_pairs(
        sets, mask, mask, THREE_QUARTERS, spanning=True
    )
    assert len(list(edges)) == 499


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(tile_weight=900, shard_bytes=20_000)]
)
def test_components_match_brute_force(spark, join):
    docs = make_near_duplicate_clusters() + corpora.pairs(
        corpora.make_edge_case_documents()
    )
    docs = (
        docs
        if join.tile_weight > 900
        else [doc for doc in docs if len(doc[1] or "") < 9999]
    )
    result = join.components(
        corpora.with_conflicting_columns(corpora.make_documents_df(spark, docs))
    )
    assert rows(result) == sort_rows(brute_force.jaccard_components(docs))


def test_edges_match_brute_force_across_tiles(spark):
    docs = make_near_duplicate_clusters()
    edges, members = JaccardJoin(3, 0.8, tile_weight=3000).pairs(
        corpora.make_documents_df(spark, docs)
    )
    set_id_by_doc = dict(rows(members))
    sets = {
        set_id_by_doc[doc_id]: brute_force.make_shingles(text, 3)
        for doc_id, text in docs
    }
    assert len(sets) == len({brute_force.make_shingles(text, 3) for _, text in docs})
    ids = sorted(sets)
    expected = brute_force.jaccard_edges(
        [sets[set_id] for set_id in ids], Fraction(4, 5)
    )
    assert rows(edges) == [
        (ids[i], ids[j], similarity) for (i, j), similarity in expected.items()
    ]


def test_threshold_is_inclusive_and_dedup_keeps_min_id(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    docs = [
        (3, "a b c d e f g h"),
        (2, "A B C D E F G"),
        (1, "a b c d e f"),
        (None, "a b c d e f"),
    ]
    docs += [(4, ""), (5, ""), (6, "É x"), (7, "é x")]
    docs_df = corpora.with_conflicting_columns(corpora.make_documents_df(spark, docs))
    deduped_df = JaccardJoin().drop_near_copies(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert rows(deduped_df, "doc_id", "text") == sort_rows(docs[1:])


def test_single_cluster_across_many_tiles_skips_tile_pairing(spark, monkeypatch):
    monkeypatch.setattr(
        JaccardJoin, "_tile_pairs", lambda *_: pytest.fail("tiles were paired")
    )
    docs = [
        (n, corpora.replace_random_words(corpora.prose(7, 150), 1, n))
        for n in range(1500)
    ]
    result = JaccardJoin(tile_weight=20_000).components(
        corpora.make_documents_df(spark, docs)
    )
    assert set(rows(result, "component_id", "component_size")) == {(0, 1500)}
