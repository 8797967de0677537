"""Deterministic weighted finite-state transducers and their composition."""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass

# (next state, output symbol, weight)
Arc = tuple[Hashable, Hashable, float]


@dataclass(frozen=True)
class Transducer:
    """A state machine that emits one output symbol per input symbol. Weights are multiplied."""

    start: Hashable
    step: Callable[[Hashable, Hashable], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into ``other``."""

        def step(state: tuple, symbol: Hashable) -> Arc:
            left_state, intermediate, left_weight = self.step(state[0], symbol)
            right_state, output, right_weight = other.step(state[1], intermediate)
            return (left_state, right_state), output, left_weight * right_weight

        return Transducer((self.start, other.start), step)

    def tabulate(self, alphabet: Iterable[Hashable]) -> list[dict[Hashable, Arc]]:
        """Build the transition table of all reachable states, with the start state at index 0."""
        states = [self.start]
        state_ids = {self.start: 0}
        table = []
        while len(table) < len(states):
            arcs = {}
            for symbol in alphabet:
                next_state, output, weight = self.step(states[len(table)], symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[symbol] = (state_ids[next_state], output, weight)
            table.append(arcs)
        return table
