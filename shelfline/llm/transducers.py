"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from typing import Self

# (output symbol, weight, next state)
Arc = tuple[int, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """A transducer with outgoing transitions in ``arcs[state][symbol]`` and initial state 0."""

    arcs: list[list[list[Arc]]]
    final_weights: list[float]

    @classmethod
    def explore(
        cls,
        start: Hashable,
        n_symbols: int,
        transition: Callable[[Hashable, int], Iterable[Arc]],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> Self:
        """Build a transducer from all states reachable from ``start`` via ``transition``."""
        states, state_ids, arcs = [start], {start: 0}, []

        def encode_arc(arc: Arc) -> Arc:
            output, weight, state = arc
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return int(output), weight, state_ids[state]

        while len(arcs) < len(states):
            state = states[len(arcs)]
            arcs.append(
                [
                    list(map(encode_arc, transition(state, symbol)))
                    for symbol in range(n_symbols)
                ]
            )
        return cls(arcs, list(map(final_weight, states)))

    def compose(self, other: Self) -> Self:
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(pair: tuple[int, int], symbol: int) -> Iterable[Arc]:
            for intermediate, weight, state in self.arcs[pair[0]][symbol]:
                for output, other_weight, other_state in other.arcs[pair[1]][
                    intermediate
                ]:
                    yield output, weight * other_weight, (state, other_state)

        def final_weight(pair: tuple[int, int]) -> float:
            return self.final_weights[pair[0]] * other.final_weights[pair[1]]

        return self.explore((0, 0), len(self.arcs[0]), transition, final_weight)

    def weigh(self, symbols: Iterable[int], rewrite_weights: Iterable[float]) -> float:
        """Return the total weight of all paths over ``symbols`` using the forward algorithm.

        When a path rewrites a symbol, its weight is multiplied by that symbol's entry in
        ``rewrite_weights``.
        """
        state_weights = {0: 1.0}
        for symbol, rewrite_weight in zip(symbols, rewrite_weights, strict=True):
            next_weights = defaultdict(float)
            for state, state_weight in state_weights.items():
                for output, weight, next_state in self.arcs[state][symbol]:
                    factor = 1.0 if output == symbol else rewrite_weight
                    next_weights[next_state] += state_weight * weight * factor
            state_weights = next_weights
        return sum(
            weight * self.final_weights[state]
            for state, weight in state_weights.items()
        )
