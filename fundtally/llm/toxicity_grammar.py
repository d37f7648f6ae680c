"""A weighted finite-state grammar for detecting verbal attacks.

Words are mapped to symbols, which pass through five transducers composed into one. Insults and
threats count as attacks. Negation cancels an attack's weight, reported speech reduces it, and a
target increases it. A clause's score is the weight of its path, in units of one plain insult.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

from fundtally.llm.transducers import Arc, Transducer

SYMBOLS = range(13)
WORD, INSULT, VIOLENCE, INTENT, TARGET, NEGATION = SYMBOLS[:6]
REPORTING, QUOTE, PAUSE, CLAUSE_END, LINE_END, ATTACK, AIMED_ATTACK = SYMBOLS[6:]

# Grammar keywords in English, German, French and Spanish, one language per line.
FUNCTION_WORDS = {
    VIOLENCE: """kill murder stab strangle shoot lynch punch
        töten umbringen erschießen erwürgen
        tuer égorger étrangler
        matar matarte apuñalar estrangular""",
    INTENT: """i'll we'll gonna i we
        werde werden
        vais allons
        voy vamos""",
    TARGET: """you you're your yourself yourselves
        du dich dir euch
        tu toi vous
        eres usted ustedes te""",
    NEGATION: """not never no nobody isn't aren't wasn't don't doesn't didn't won't wouldn't
        nicht nie kein keine
        pas jamais
        nunca""",
    REPORTING: """said says wrote writes claimed claims called quoted reported shouted told
        sagte schrieb nannte
        disait écrit traité
        dijo escribió llamó""",
    CLAUSE_END: """but however
        aber sondern
        mais
        pero sino""",
}
# Default lexicon of common English insults. Training on labels can add or remove entries.
SEED_INSULTS = frozenset(
    "asshole bastard bitch cretin dumbass idiot idiots imbecile moron morons scumbag stupid".split()
)

# Prefix lengths allowed in a lexicon, to cover a word's inflected forms.
STEM_LENGTHS = range(4, 9)
# Number of subsequent words that a negation or declared intent applies to.
SCOPE = 4

_PUNCTUATION_SYMBOLS = {
    **dict.fromkeys('"“”„«»', QUOTE),
    **dict.fromkeys(",:", PAUSE),
    **dict.fromkeys(".!?;", CLAUSE_END),
    "\n": LINE_END,
}
_TOKEN_PATTERN = re.compile(rf"\w+(?:'\w+)?|[{''.join(_PUNCTUATION_SYMBOLS)}]")
_ATTACKS = (ATTACK, AIMED_ATTACK)
_ENDS = (CLAUSE_END, LINE_END)
_WORD_CACHE_SIZE = 1 << 18


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words and the punctuation for pauses, clause ends and quotes."""
    return _TOKEN_PATTERN.findall(text.lower().replace("’", "'"))


def get_stems(word: str) -> list[str]:
    """Return the word's prefixes, formatted as ``stem*``."""
    return [word[:length] + "*" for length in STEM_LENGTHS if length <= len(word)]


def terms_of(word: str) -> list[str]:
    """Return the lexicon entries that would match a word: the word itself and its stems."""
    return [word, *get_stems(word)]


@dataclass(frozen=True)
class Grammar:
    """A lexicon of ``insults`` and each construction's adjustment to an attack's weight of 1."""

    insults: frozenset[str] = SEED_INSULTS
    negated: float = -1.0
    reported: float = -0.75
    targeted: float = 1.5

    def transducers(self) -> list[Transducer]:
        """Build the five transducers in the order they are applied."""
        stages = [
            (None, self._insult),
            ((0, False), self._threat),
            (0, self._negation),
            ((False, False), self._reported_speech),
            ((False, False), self._target),
        ]
        return [
            Transducer.build(len(SYMBOLS), start, transition)
            for start, transition in stages
        ]

    def matcher(self) -> Callable[[str], list[tuple[str, float]]]:
        """Build a function that returns the text and score of each clause with a positive score."""
        transducer = reduce(Transducer.compose, self.transducers())
        symbol_table = {
            word: symbol
            for symbol, words in FUNCTION_WORDS.items()
            for word in words.split()
        }
        symbol_table |= _PUNCTUATION_SYMBOLS

        @lru_cache(_WORD_CACHE_SIZE)
        def get_symbol(token: str) -> int:
            return symbol_table.get(
                token, WORD if self.insults.isdisjoint(terms_of(token)) else INSULT
            )

        def match(text: str) -> list[tuple[str, float]]:
            tokens = tokenize(text)
            symbols = bytes(map(get_symbol, tokens))
            if INSULT not in symbols and VIOLENCE not in symbols:
                return []
            return list(_score_clauses(tokens, transducer.run([*symbols, LINE_END])))

        return match

    def _insult(self, state: None, symbol: int) -> Arc:
        return (state, ATTACK, 1.0) if symbol == INSULT else (state, symbol, 0.0)

    def _threat(self, state: tuple[int, bool], symbol: int) -> Arc:
        """Match a speaker's intent followed by violence and its target, in either order."""
        scope, pending_symbol = state
        if symbol == INTENT:
            return (SCOPE, False), symbol, 0.0
        if not scope or symbol in _ENDS:
            return (0, False), symbol, 0.0
        if symbol not in (VIOLENCE, TARGET):
            return (scope - 1, pending_symbol), symbol, 0.0
        if pending_symbol and pending_symbol != symbol:
            return (0, False), AIMED_ATTACK, 1.0
        return (SCOPE, symbol), symbol, 0.0

    def _negation(self, scope: int, symbol: int) -> Arc:
        """Cancel negated attacks. A pause ends the scope, so "No, you idiot" is still an attack."""
        if symbol == NEGATION:
            return SCOPE, symbol, 0.0
        if scope and symbol in _ATTACKS:
            return scope - 1, WORD, self.negated
        return 0 if symbol in (PAUSE, *_ENDS) else max(0, scope - 1), symbol, 0.0

    def _reported_speech(self, state: tuple[bool, bool], symbol: int) -> Arc:
        """Downweight attacks inside quotes or between a reporting verb and the clause's end."""
        in_quotes, in_reported_speech = state
        if symbol in _ATTACKS and (in_quotes or in_reported_speech):
            return state, WORD, self.reported
        in_quotes = symbol != LINE_END and in_quotes != (symbol == QUOTE)
        in_reported_speech = symbol not in _ENDS and (
            in_reported_speech or symbol == REPORTING
        )
        return (in_quotes, in_reported_speech), symbol, 0.0

    def _target(self, state: tuple[bool, bool], symbol: int) -> Arc:
        """Add weight at the end of a clause that contains both an attack and a target."""
        has_attack, has_target = state
        if symbol in _ENDS:
            return (False, False), symbol, self.targeted * (has_attack and has_target)
        return (
            (
                has_attack or symbol in _ATTACKS,
                has_target or symbol in (TARGET, AIMED_ATTACK),
            ),
            symbol,
            0,
        )


def _score_clauses(
    tokens: list[str], path: Iterable[tuple[int, float]]
) -> Iterator[tuple[str, float]]:
    start, score = 0, 0.0
    for i, (output, weight) in enumerate(path):
        score += weight
        if output in _ENDS:
            if score > 0:
                yield " ".join(tokens[start:i]), score
            start, score = i + 1, 0.0
