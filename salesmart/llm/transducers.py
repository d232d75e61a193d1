"""Deterministic weighted finite-state transducers and their composition."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from typing import NamedTuple

# (next state, output symbol, weight)
Arc = tuple[Hashable, int, float]


class Transducer(NamedTuple):
    start: Hashable
    # Transition function: maps a state and an input symbol to the outgoing arc.
    step: Callable[[Hashable, int], Arc]


def compose(*stages: Transducer) -> Transducer:
    """Compose transducers, feeding each stage's output to the next and multiplying the weights."""

    def step(states: tuple, symbol: int) -> Arc:
        next_states, combined_weight = [], 1.0
        for stage, state in zip(stages, states):
            state, symbol, weight = stage.step(state, symbol)
            next_states.append(state)
            combined_weight *= weight
        return tuple(next_states), symbol, combined_weight

    return Transducer(tuple(stage.start for stage in stages), step)


def build_transition_table(
    transducer: Transducer, alphabet: Sequence[int]
) -> list[list[tuple[int, int, float]]]:
    """Return each reachable state's arcs, indexed by alphabet position. The start state is 0."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    for state in states:
        table.append([])
        for symbol in alphabet:
            target, output_symbol, weight = transducer.step(state, symbol)
            if target not in state_ids:
                state_ids[target] = len(states)
                states.append(target)
            table[-1].append((state_ids[target], int(output_symbol), weight))
    return table
