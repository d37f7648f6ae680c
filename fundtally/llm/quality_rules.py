"""Quality filtering with weak supervision, using only built-in DataFrame functions.

Each rule is a labeling function that votes good or bad, or abstains. No ground truth is needed:
expectation-maximisation (EM) estimates each rule's accuracy from agreement between rules across the
corpus (Dawid and Skene, 1979; Ratner et al., "Data Programming", 2016). Documents are filtered on
their posterior probability of being good, so a single unreliable rule cannot reject one on its own.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    exp,
    get,
    inline,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from fundtally.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    doc_id,
    let,
    extract_matches,
    total,
    text_or_empty,
)
from fundtally.workspace import save

GOOD, ABSTAIN, BAD = 1, 0, -1

# Hard filters: documents outside these limits are rejected regardless of the votes.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Fitting collects one count per vote combination, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12

# Regex patterns to count in each text, keyed by output column.
_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_small_words": r" \p{Ll}{1,3}(?= )",
    "n_sentences": r"[.!?](?<=[\p{Ll}\p{Lo}].)(?=\s++[\p{Lu}\p{Lo}]|\s*+$)",
}

# Rules are assumed to be better than random but never perfect.
_ACCURACY_RANGE = (0.55, 0.99)
_INITIAL_ACCURACY = 0.8
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 500


def measure(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text statistics used by the rules. All are 0 for empty text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words covered by any repeated 8-gram.
    ``n_echoes`` counts words equal to the previous word. ``n_small_words`` counts lowercase words
    of up to three letters, a language-agnostic proxy for function words.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    num_dup_lines = let(lines, lambda lines: size(lines) - size(array_distinct(lines)))
    return docs.select(
        doc_id(),
        inline(transform(array(extract_matches(text, WORD_PATTERN)), _word_counts)),
        num_dup_lines.cast("long").alias("n_dup_lines"),
        *[
            count_matches(text, pattern).alias(name)
            for name, pattern in _COUNT_PATTERNS.items()
        ],
    )


def default_rules() -> dict[str, Column]:
    """Return the default prose rules by name, as expressions over the columns of ``measure``."""

    def per_word(count_col: str) -> Column:
        return try_divide(count_col, "n_words")

    def per_char(count_col: str) -> Column:
        return try_divide(count_col, "word_chars")

    function_word_ratio = per_word("n_small_words") - per_word("n_echoes") / 2
    sentence_ratio = per_word("n_sentences")
    special_char_ratio = (
        per_char("n_symbols") + per_char("n_capitals") + per_char("n_digits")
    )
    return {
        "function_words": vote(
            good=function_word_ratio >= 0.12, bad=function_word_ratio < 0.04
        ),
        "sentences": vote(
            good=sentence_ratio.between(0.025, 0.4), bad=sentence_ratio < 0.01
        ),
        "plain_letters": vote(
            good=special_char_ratio < 0.06, bad=special_char_ratio > 0.3
        ),
        "symbols": vote(bad=per_word("n_symbols") > 0.1),
        "capitals": vote(bad=per_char("n_capitals") > 0.5),
        "digits": vote(bad=per_char("n_digits") > 0.4),
        "word_length": vote(bad=~per_word("word_chars").between(3, 12)),
        "vocabulary": vote(bad=col("n_distinct_words") < 2 * sqrt("n_words")),
        "echoes": vote(bad=per_word("n_echoes") > 0.25),
        "repeated_passages": vote(bad=per_word("n_repeat_words") > 0.2),
        "repeated_lines": vote(bad=per_word("n_dup_lines") > 0.05),
    }


def vote(bad: Column, good: Column | None = None) -> Column:
    """Build a rule that abstains unless one of its conditions is true. ``bad`` takes precedence."""
    label = when(bad, BAD)
    return (label if good is None else label.when(good, GOOD)).otherwise(ABSTAIN)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and the estimated accuracy of each rule."""

    prior: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(cls, votes: DataFrame, rule_count: int) -> "LabelModel":
        """Fit the model to the ``votes`` array column, assuming rule errors are independent."""
        if not 0 < rule_count <= MAX_RULES:
            raise ValueError(f"between 1 and {MAX_RULES} rules are needed")
        vote_counts = sorted(votes.groupBy("votes").count().collect())
        model = cls(0.5, (_INITIAL_ACCURACY,) * rule_count)
        for _ in range(_MAX_ITERATIONS):
            previous = model
            model = model._improved(vote_counts)
            param_pairs = zip(
                (previous.prior, *previous.accuracies), (model.prior, *model.accuracies)
            )
            if all(abs(old - new) < _TOLERANCE for old, new in param_pairs):
                break
        return model

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        return 1 / (1 + exp(-self._log_odds(votes)))

    def _log_odds(self, votes: Column | Sequence[int]) -> Column | float:
        weighted_votes = (
            votes[i] * _logit(accuracy) for i, accuracy in enumerate(self.accuracies)
        )
        return sum(weighted_votes, _logit(self.prior))

    def _improved(
        self, vote_counts: Sequence[tuple[Sequence[int], int]]
    ) -> "LabelModel":
        """Run one EM step, smoothing each estimate with a pseudocount of one."""
        expected_good, num_docs = 0.5, 1
        expected_correct = [_INITIAL_ACCURACY] * len(self.accuracies)
        num_votes = [1] * len(self.accuracies)
        for votes, count in vote_counts:
            posterior = 1 / (1 + math.exp(-self._log_odds(votes)))
            expected_good = expected_good + count * posterior
            num_docs = num_docs + count
            for i, label in enumerate(votes):
                if label != ABSTAIN:
                    expected_correct[i] += count * (
                        posterior if label == GOOD else 1 - posterior
                    )
                    num_votes[i] += count
        lower, upper = _ACCURACY_RANGE
        accuracies = (
            min(upper, max(lower, correct / n))
            for correct, n in zip(expected_correct, num_votes)
        )
        return LabelModel(expected_good / num_docs, tuple(accuracies))


def apply_quality_rules(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the columns of ``measure`` plus ``votes``, ``quality``, ``base_failed`` and ``kept``.

    ``votes`` follows the order of ``rules``; a null vote counts as an abstention. ``quality`` is
    the posterior probability. A document is ``kept`` if its quality is at least ``threshold`` and
    it is neither too short nor too repetitive (``base_failed``), so empty texts are never kept.
    Duplicate rows are counted separately when fitting the label model.
    """
    rules = default_rules() if rules is None else rules
    votes = array(*[vote(bad=rule < 0, good=rule > 0) for rule in rules.values()])
    votes_df = save(measure(docs)).withColumn("votes", votes)
    quality = LabelModel.fit(votes_df, len(rules)).probability(col("votes"))
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    return votes_df.withColumns(
        {
            "quality": quality,
            "base_failed": base_failed,
            "kept": ~base_failed & (quality >= threshold),
        }
    )


def _word_counts(words: Column) -> Column:
    consecutive_repeats = F.filter(words, lambda word, i: word == get(words, i - 1))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_distinct_words": size(array_distinct(words)),
        "n_echoes": size(consecutive_repeats),
        "n_repeat_words": when(
            size(words) > REPEAT_WINDOW, _count_repeated_words(words)
        ).otherwise(0),
    }
    return struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _count_repeated_words(words: Column) -> Column:
    windows = transform(
        sequence(lit(1), size(words) - REPEAT_WINDOW + 1),
        lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)),
    )

    def count_repeated(windows: Column) -> Column:
        all_distinct = size(array_distinct(windows)) == size(windows)
        return when(all_distinct, 0).otherwise(
            let(_find_repeated_window_starts(windows), _count_covered_words)
        )

    return let(windows, count_repeated)


def _find_repeated_window_starts(windows: Column) -> Column:
    """Return the ascending start indices of repeated windows. Sorting makes duplicates adjacent."""
    indexed = transform(
        windows, lambda words, i: struct(words.alias("words"), i.alias("at"))
    )

    def find_adjacent_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda window, i: (window["words"] == get(sorted_windows, i - 1)["words"])
            | (window["words"] == get(sorted_windows, i + 1)["words"]),
        )

    return sort_array(let(sort_array(indexed), find_adjacent_duplicates)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count covered words, clipping each window at the next start to avoid double counting."""
    window_size = lit(REPEAT_WINDOW)
    return total(
        transform(
            starts, lambda start, i: least(window_size, get(starts, i + 1) - start)
        )
    )


def _logit(prob: float) -> float:
    return math.log(prob / (1 - prob))
