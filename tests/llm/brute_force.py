"""Brute-force reference implementations of the corpus operators over ``(doc_id, text)`` pairs."""

import hashlib
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words, ngram_size):
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def sha256(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def make_shingles(text, ngram_size=5):
    words = split_words((text or "").translate(_ASCII_LOWER))
    return frozenset(word_ngrams(words, min(ngram_size, len(words))) if words else [])


def jaccard_edges(sets, threshold=Fraction(3, 4)):
    """Return the Jaccard similarities that meet ``threshold``, keyed by pair of set indices."""
    edges = {}
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if overlap := len(left & right):
            if (
                similarity := Fraction(overlap, len(left) + len(right) - overlap)
            ) >= threshold:
                edges[i, j] = float(similarity)
    return edges


def jaccard_components(docs, ngram_size=5, threshold=Fraction(3, 4)):
    shingle_sets = [make_shingles(text, ngram_size) for _, text in docs]
    labels = list(range(len(docs)))
    for i, j in jaccard_edges(shingle_sets, threshold):
        if labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    results = []
    for (doc_id, _), shingles, label in zip(docs, shingle_sets, labels):
        ids = [
            other_id
            for (other_id, _), other_label in zip(docs, labels)
            if other_label == label
        ]
        component_id = min(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        results.append((doc_id, len(shingles), component_id, len(ids)))
    return results


def remove_duplicate_passages(docs, ngram_size=13):
    min_doc_ids = {}
    for doc_id, text in docs:
        for ngram in (
            word_ngrams(split_words(text), ngram_size) if doc_id is not None else []
        ):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    results = []
    for doc_id, text in docs:
        words, removed_indices = split_words(text), set()
        for start, ngram in enumerate(word_ngrams(words, ngram_size)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_indices.update(range(start, start + ngram_size))
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results.append((doc_id, len(words), len(removed_indices), deduped_text))
    return results


def text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 8)
    counts = Counter(ngrams)
    duplicate_starts = [
        start for start, ngram in enumerate(ngrams) if counts[ngram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in duplicate_starts for offset in range(8)}),
    )


def find_validated_pii_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card(value):
        luhn_terms = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            13 <= len(extract_digits(value)) <= 19
            and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
        )

    def is_ip(value):
        return all(int(octet) <= 255 for octet in value.split("."))

    recognizers = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in recognizers
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
