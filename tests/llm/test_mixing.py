import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fundtally.llm import cube
from fundtally.llm.mixing import Mixture, weight_by_name, weight_round_robin
from tests.compare import sort_rows, rows
from tests.llm import brute_force, corpora


def test_flight_phase_preserves_totals_and_leaves_few_units_undecided():
    rng = np.random.default_rng(0)
    sizes = rng.lognormal(4, 1.2, 5000).astype(int)
    probs = rng.random(5000)
    flight_probs = cube.run_flight_phase(probs, sizes, rng)
    assert (
        cube.is_undecided(flight_probs).sum() <= cube.LANDING_UNITS
        and 0 <= flight_probs.min() <= flight_probs.max() <= 1
    )
    assert (flight_probs.sum(), flight_probs @ sizes) == pytest.approx(
        (probs.sum(), probs @ sizes)
    )
    selection = cube.run_landing_phase(flight_probs, sizes, rng)
    assert set(selection) == {0, 1}
    assert selection @ sizes == pytest.approx(probs @ sizes, rel=0.001)


def test_flight_phase_preserves_inclusion_probabilities_in_expectation():
    rng = np.random.default_rng(1)
    sizes = rng.integers(0, 6, 40)
    probs = rng.random(40)
    means = np.mean(
        [cube.run_flight_phase(probs, sizes, rng) for _ in range(1500)], axis=0
    )
    assert means == pytest.approx(probs, abs=0.05)


def test_redistributes_shortfall_from_small_sources(spark):
    sizes = [(None, 0), ("a", 700), ("B", 190), ("b", 10), ("c", 100)]
    sources = spark.createDataFrame(sizes, "source string, source_size long")
    targets = Mixture(weight_round_robin(1, 2, 3), share=1.5).targets(sources)
    assert rows(targets, "source", "weight", "target") == [
        (None, 2, 0),
        ("B", 1, 390),
        ("a", 2, 780),
        ("b", 3, 30),
        ("c", 1, 300),
    ]
    b_only_targets = (
        Mixture(weight_by_name({"b": 1})).targets(sources).filter("target > 0")
    )
    assert rows(b_only_targets, "source", "target") == [("b", 30)]


def test_word_and_document_counts_meet_targets_across_many_cells(spark):
    rng = random.Random(3)
    sources = rng.choices(["hot", "x", "y", None], [6, 1, 2, 2], k=3000)
    docs = [
        (n, "w " * int(rng.lognormvariate(3, 1)), source)
        for n, source in enumerate(sources)
    ]
    docs += [(0, "the same row", "hot")] * 1500
    mixture = Mixture(weight_round_robin(1, 2, 3), cell_size=100)
    plan = mixture.plan(corpora.make_documents_df(spark, docs))
    totals = plan.groupBy("source").agg(
        F.max("target"),
        F.sum(col("copies") * col("size")),
        F.sum(col("target") / col("source_size")),
        F.sum("copies"),
        F.max(F.abs(col("copies") - col("target") / col("source_size"))),
    )
    for _, target, word_count, expected_doc_count, doc_count, max_deviation in rows(
        totals
    ):
        assert word_count == pytest.approx(target, rel=0.005)
        assert doc_count == pytest.approx(expected_doc_count, abs=4)
        assert max_deviation < 1
    assert rows(
        mixture.plan(corpora.make_documents_df(spark, docs[::-1], partitions=7))
    ) == rows(plan)


def test_mix_replicates_unmodified_rows_according_to_plan(spark):
    docs = corpora.make_edge_case_documents()
    mixture = Mixture(weight_round_robin(1, 2, 3))
    docs_df = corpora.with_conflicting_columns(corpora.make_documents_df(spark, docs))
    plan = rows(mixture.plan(docs_df), "doc_id", "size", "source", "copies")
    mixed_df = mixture.mix(docs_df)

    def to_word_counts(docs):
        return [
            (doc_id, len(brute_force.split_words(text)), source)
            for doc_id, text, source in docs
        ]

    assert [row[:3] for row in plan] == sort_rows(to_word_counts(docs))
    assert mixed_df.dtypes == docs_df.dtypes
    sampled = rows(mixed_df, "doc_id", "text", "source")
    assert set(sampled) <= set(docs) and max(row[3] for row in plan) == 3
    assert Counter(to_word_counts(sampled)) == Counter(
        row[:3] for row in plan for _ in range(row[3])
    )
