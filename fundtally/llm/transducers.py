"""Deterministic weighted finite-state transducers that emit one symbol per input symbol.

Weights are additive, both along a path and under composition.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A transition table: ``arcs[state][symbol]`` is (next state, output, weight). Starts at 0."""

    arcs: tuple[tuple[Arc, ...], ...]

    @classmethod
    def build(
        cls, symbols: int, start: Hashable, transition: Callable[..., Arc]
    ) -> "Transducer":
        """Tabulate ``transition(state, symbol)`` over all states reachable from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            row = []
            for symbol in range(symbols):
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                row.append((state_ids[next_state], output, weight))
            arcs.append(tuple(row))
        return cls(tuple(arcs))

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that applies ``other`` to the output of this one."""

        def transition(states: tuple[int, int], symbol: int) -> Arc:
            next_state, intermediate_symbol, weight = self.arcs[states[0]][symbol]
            other_next_state, output, other_weight = other.arcs[states[1]][
                intermediate_symbol
            ]
            return (next_state, other_next_state), output, weight + other_weight

        return Transducer.build(len(self.arcs[0]), (0, 0), transition)

    def run(self, symbols: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield the output and weight of each arc traversed while reading ``symbols``."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
