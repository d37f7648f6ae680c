"""Score documents for toxicity using clauses matched by a finite-state grammar.

The model learns two things from labels: which words and stems are insults, in any language, and how
to map a document's total clause score to a probability. A long clean text does not dilute an
attack. See ``toxicity_grammar`` for clause scoring.
"""

import math
import sys
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from fundtally.llm.expressions import doc_id, text_or_empty
from fundtally.llm.labelled import Sample
from fundtally.llm.toxicity_grammar import Grammar, get_stems, terms_of, tokenize

# A term is learned only if it meets both thresholds: the ratio of its rate in toxic documents to
# its rate in clean ones, and its log-likelihood ratio against chance.
MIN_RATE_RATIO = 40
MIN_SURPRISE = 9.0
# Prune a stem if one longer term accounts for this share of its occurrences in toxic documents.
MIN_LONGER_TERM_SHARE = 0.8

_PREDICTION_SCHEMA = "score double, clauses array<struct<words: string, score: double>>"
# Strength of the L2 penalty that shrinks the bias and slope toward their initial values.
_REGULARIZATION = 0.2
_NEWTON_STEPS = 50

Vocabulary = tuple[str, ...]


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic toxicity model with log-odds ``bias + slope * log(1 + total clause score)``.

    The defaults work without labels: one targeted attack or two plain insults make a text toxic.
    """

    grammar: Grammar = Grammar()
    bias: float = -4.0
    slope: float = 5.0

    def fit(self, sample: Sample) -> "ToxicityModel":
        """Return a model fitted to ``sample``, or this model if either class is missing."""
        texts, labels = _drop_near_duplicates(sample)
        if len(set(labels)) < 2:
            return self
        toxic_texts, clean_texts = (
            list(compress(texts, labels == label)) for label in (1, 0)
        )
        grammar = _learn_insults(self.grammar, toxic_texts, clean_texts)
        match = grammar.matcher()
        features = np.array(
            [(1.0, _aggregate_clause_scores(match(text))) for text in texts]
        )
        initial_weights = weights = np.array([self.bias, self.slope])
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh(features @ weights / 2)) / 2
            gradient = features.T @ (probs - labels) + _REGULARIZATION * (
                weights - initial_weights
            )
            hessian = (
                features.T * probs * (1 - probs)
            ) @ features + _REGULARIZATION * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            weights = weights - step / max(1, np.linalg.norm(step))
        return ToxicityModel(grammar, *weights.tolist())

    def probability(self, clauses: list[tuple[str, float]]) -> float:
        return (
            1
            + math.tanh(
                (self.bias + self.slope * _aggregate_clause_scores(clauses)) / 2
            )
        ) / 2


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and contributing ``clauses``.

    An empty text scores the same as any text without an attack. No shuffle is required.
    """
    return docs_df.select(doc_id(), _predict_toxicity(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs_df.filter(_predict_toxicity(model)["score"] < threshold)


def _predict_toxicity(model: ToxicityModel) -> Column:
    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        match = model.grammar.matcher()
        clauses_type = pa.list_(
            pa.struct({"words": pa.string(), "score": pa.float64()})
        )
        for texts in batches:
            clauses = [match(text.as_py().decode(errors="replace")) for text in texts]
            scores = pa.array(map(model.probability, clauses), pa.float64())
            fields = [scores, pa.array(clauses, clauses_type)]
            yield pa.StructArray.from_arrays(fields, ["score", "clauses"])

    return predict_batches(text_or_empty().cast("binary"))


def _aggregate_clause_scores(clauses: list[tuple[str, float]]) -> float:
    return math.log1p(sum(score for _, score in clauses))


def _drop_near_duplicates(sample: Sample) -> Sample:
    """Deduplicate texts by label and the MinHash of their word trigrams, keeping the first.

    Otherwise, every word of a heavily duplicated toxic text would look like an insult.
    """
    text_by_key: dict[tuple[int, int], str] = {}
    for text, label in zip(sample.texts, sample.labels.tolist()):
        words = text.encode().split()
        trigrams = map(b" ".join, zip(words, words[1:], words[2:]))
        min_hash = min(map(zlib.crc32, trigrams), default=zlib.crc32(text.encode()))
        text_by_key.setdefault((min_hash, label), text)
    return Sample(
        list(text_by_key.values()),
        np.array([label for _, label in text_by_key], np.int64),
    )


def _learn_insults(
    grammar: Grammar, toxic_texts: list[str], clean_texts: list[str]
) -> Grammar:
    """Add terms that indicate toxicity, and drop known terms that occur mostly in clean texts.

    A second pass searches toxic texts that still score too low for terms matching multiple words.
    This finds stems shared by insults that are too varied to learn individually from few labels.
    """
    toxic_vocabs, clean_vocabs = (
        list(map(_distinct_words, texts)) for texts in (toxic_texts, clean_texts)
    )
    grammar = replace(
        grammar,
        insults=_find_discriminative_terms(
            toxic_vocabs, clean_vocabs, 1, grammar.insults
        ),
    )
    match = grammar.matcher()
    low_score_mask = (
        sum(score for _, score in match(text)) < 2 for text in toxic_texts
    )
    stems = _find_discriminative_terms(
        list(compress(toxic_vocabs, low_score_mask)), clean_vocabs, 2, frozenset()
    )
    return replace(grammar, insults=grammar.insults | stems)


def _distinct_words(text: str) -> Vocabulary:
    return tuple(map(sys.intern, set(tokenize(text))))


def _find_discriminative_terms(
    toxic_vocabs: list[Vocabulary],
    clean_vocabs: list[Vocabulary],
    min_matches: int,
    known_terms: frozenset[str],
) -> frozenset[str]:
    """Find terms that match at least ``min_matches`` words far more often in toxic texts."""
    if not toxic_vocabs:
        return known_terms
    toxic_prior = len(toxic_vocabs) / (len(toxic_vocabs) + len(clean_vocabs))
    toxic_counts = _count_texts_per_term(toxic_vocabs, terms_of, min_matches)
    candidates = known_terms | {
        term
        for term, n in toxic_counts.items()
        if -n * math.log(toxic_prior) >= MIN_SURPRISE
    }
    clean_counts = _count_texts_per_term(
        clean_vocabs, lambda word: candidates.intersection(terms_of(word)), min_matches
    )

    def is_discriminative(term: str) -> bool:
        n_toxic = toxic_counts[term]
        n_clean = clean_counts[term]
        if term in known_terms:
            return n_clean <= n_toxic + 1
        class_stats = ((n_toxic, toxic_prior), (n_clean, 1 - toxic_prior))
        llr = sum(
            n * math.log(n / (n_toxic + n_clean) / prior)
            for n, prior in class_stats
            if n
        )
        return llr >= MIN_SURPRISE and n_toxic / len(
            toxic_vocabs
        ) >= MIN_RATE_RATIO * n_clean / len(clean_vocabs)

    selected_terms = frozenset(filter(is_discriminative, candidates))
    return _prune_broad_stems(selected_terms, toxic_vocabs) | (
        selected_terms & known_terms
    )


def _prune_broad_stems(
    terms: frozenset[str], toxic_vocabs: list[Vocabulary]
) -> frozenset[str]:
    """Remove stems whose occurrences come mostly from a single longer term.

    A small sample may have no clean word that starts like "pathetic", but "path" is not an insult.
    """
    term_counts: Counter[str] = Counter()
    for word, doc_count in Counter(chain.from_iterable(toxic_vocabs)).items():
        term_counts.update(dict.fromkeys(terms.intersection(terms_of(word)), doc_count))
    return terms - {
        stem
        for term in terms
        for stem in get_stems(term.removesuffix("*"))
        if stem != term
        and term_counts[term] >= MIN_LONGER_TERM_SHARE * term_counts[stem] > 0
    }


def _count_texts_per_term(
    vocabs: list[Vocabulary],
    get_terms: Callable[[str], Iterable[str]],
    min_matches: int,
) -> Counter[str]:
    """Count, for each term, the texts where it matches at least ``min_matches`` distinct words."""
    get_cached_terms = lru_cache(1 << 17)(lambda word: tuple(get_terms(word)))
    doc_counts: Counter[str] = Counter()
    for words in vocabs:
        match_counts = Counter(chain.from_iterable(map(get_cached_terms, words)))
        doc_counts.update(
            term for term, count in match_counts.items() if count >= min_matches
        )
    return doc_counts
