"""Tests for the toxicity grammar and model. All insults and threats are synthetic test data."""

import random
from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtally.llm.labelled import Sample
from fundtally.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from fundtally.llm.toxicity_grammar import SYMBOLS, Grammar
from fundtally.llm.transducers import Transducer
from tests.compare import sort_rows, rows
from tests.llm import corpora

MATCHER = Grammar().matcher()
TRANSDUCERS = Grammar().transducers()
COMPOSED = reduce(Transducer.compose, TRANSDUCERS)
INVENTED_INSULTS = ["zorblat", "grifnik", "snurgle", "vexmop"]


@pytest.mark.parametrize(
    ("text", "scores"),
    [
        ("What an idiot", [1.0]),
        ("You are an IDIOT. A moron!", [2.5, 1.0]),
        ("Idiots, all of you", [2.5]),
        ("You are not an idiot", []),
        ("No, you are an idiot", [2.5]),
        ("You are no idiot", []),
        ("You aren’t stupid, but he is a moron", [1.0]),
        ("Not that anyone here has asked you, idiot", [2.5]),
        ("They called you an idiot", [0.25]),
        ('The note read "Go. You idiot." That was stupid', [0.25, 1.0]),
        ('An open " quote\nyou idiot', [2.5]),
        ("I will kill you", [2.5]),
        ("Ich werde dich umbringen", [2.5]),
        ("I would never kill you", []),
        ("I will kill the process. You may wait", []),
        ("Smoking can kill you", []),
        ("He said I will kill you", [0.25]),
        ("An idiotic plan", []),
    ],
)
def test_scores_clauses_by_grammatical_structure(text, scores):
    assert [score for _, score in MATCHER(text)] == scores


@settings(max_examples=200, deadline=None, database=None)
@given(symbols=st.lists(st.sampled_from(SYMBOLS), min_size=1, max_size=30))
def test_composed_transducer_matches_sequential_application(symbols):
    outputs, weights = symbols, np.zeros(len(symbols))
    for transducer in TRANSDUCERS:
        outputs, step_weights = zip(*transducer.run(outputs))
        weights += step_weights
    assert list(COMPOSED.run(symbols)) == list(zip(outputs, weights))


def make_labelled_sample(seeds, insults=INVENTED_INSULTS):
    def make_text(seed):
        rng = random.Random(seed)
        words = corpora.prose(seed, 60 + seed % 300).split()
        for insult in rng.choices(insults, k=3) if seed % 8 == 0 else []:
            words.insert(rng.randrange(len(words)), insult)
        return " ".join(words)

    return Sample(
        list(map(make_text, seeds)), np.array([int(seed % 8 == 0) for seed in seeds])
    )


def test_model_generalizes_to_holdout_set_despite_training_duplicates():
    model = ToxicityModel().fit(make_labelled_sample([*range(400), *[0] * 200]))
    holdout = make_labelled_sample(range(1000, 1400))
    matcher = model.grammar.matcher()
    predicted = [model.probability(matcher(text)) >= 0.5 for text in holdout.texts]
    assert np.mean(predicted == holdout.labels) >= 0.99
    assert not matcher(corpora.prose(0, 60))


def test_words_sharing_only_a_prefix_with_insults_are_not_flagged():
    model = ToxicityModel().fit(
        make_labelled_sample(range(400), ["pathetic", "worthless", "loser"])
    )
    matcher = model.grammar.matcher()
    assert model.probability(matcher("A pathetic, worthless loser")) >= 0.5
    assert not matcher("This path is worth it, even if you lose a day")


def test_stem_with_many_inflections_matches_unseen_forms():
    inflections = [f"zorblat{suffix}" for suffix in "a e i o u en ig ung".split()]
    matcher = (
        ToxicityModel()
        .fit(make_labelled_sample(range(400), inflections))
        .grammar.matcher()
    )
    assert matcher("zorblaty") and not matcher("zorbing")


def test_fit_is_noop_for_empty_or_single_class_sample():
    for seeds in ([], [1, 2], [8]):
        assert ToxicityModel().fit(make_labelled_sample(seeds)) == ToxicityModel()


def test_detects_insult_at_end_of_long_text_and_keeps_edge_case_rows(spark):
    clean_docs = corpora.make_edge_case_documents()
    toxic_doc = (77, corpora.prose(9, 50_000) + " You idiot", "a")
    docs_df = corpora.with_conflicting_columns(
        corpora.make_documents_df(spark, [*clean_docs, toxic_doc])
    )
    scored_df = score_toxicity(docs_df, ToxicityModel())
    assert rows(scored_df.filter("score >= 0.5"), "doc_id", "clauses.words") == [
        (77, ["you idiot"])
    ]
    assert scored_df.filter("score > 0 AND score < 0.1").count() == len(clean_docs)
    filtered_df = drop_toxic(docs_df, ToxicityModel())
    assert filtered_df.dtypes == docs_df.dtypes
    assert rows(filtered_df, "doc_id", "text", "source") == sort_rows(clean_docs)
