import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fundtally.llm import quality_rules
from fundtally.llm.quality_rules import LabelModel, apply_quality_rules, measure, vote
from tests.compare import sort_rows, get_query_plan, rows
from tests.llm import brute_force, corpora

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a ", "a ", "b\n", " \n", "#\r\n"], k=n))
        for n in range(120)
    ]
    texts += ["x " * 8, "x " * 9, "x " * 50_000, *map(corpora.junk, range(4))]
    docs = corpora.pairs(corpora.make_edge_case_documents()) + list(
        enumerate(texts, start=50)
    )
    stats_df = measure(
        corpora.with_conflicting_columns(corpora.make_documents_df(spark, docs))
    )
    expected = [(doc_id, *brute_force.text_statistics(text)) for doc_id, text in docs]
    assert rows(stats_df, "doc_id", *COUNT_COLUMNS) == sort_rows(expected)
    assert "Python" not in get_query_plan(stats_df) and "Arrow" not in get_query_plan(
        stats_df
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((20_000, 5)) < accuracies
    has_vote = rng.random((20_000, 5)) < 0.7
    votes = [
        (row,) for row in (np.where(is_correct, labels, -labels) * has_vote).tolist()
    ]
    model = LabelModel.fit(spark.createDataFrame(votes, "votes array<int>"), 5)
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)


def test_rejects_junk_and_keeps_prose_despite_one_bad_vote(spark):
    good = [corpora.prose(seed, 30 + 5 * seed) for seed in range(120)]
    good.append(corpora.prose(0, 100) + "\nThe end.\nFin." * 4)
    bad = [
        *map(corpora.junk, range(24)),
        corpora.prose(1, 19),
        f"{corpora.prose(2)} " * 2,
        None,
    ]
    results = rows(
        apply_quality_rules(corpora.make_documents_df(spark, enumerate(good + bad))),
        "doc_id",
        "kept",
        "votes",
    )
    assert [kept for _, kept, _ in results] == [True] * len(good) + [False] * len(bad)
    assert quality_rules.BAD in results[len(good) - 1][2]


def test_keeps_all_clean_documents_and_allows_custom_rules_to_abstain(spark):
    docs_df = corpora.make_documents_df(
        spark, [(seed, corpora.prose(seed)) for seed in range(50)]
    )
    rules = {"long": vote(good=col("n_words") > 50, bad=lit(False)), "mute": lit(None)}
    assert (
        set(rows(apply_quality_rules(docs_df), "kept"))
        == set(rows(apply_quality_rules(docs_df, rules), "kept"))
        == {(True,)}
    )
