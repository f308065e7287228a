"""Learns the format of a family of strings as a probabilistic automaton, using ALERGIA state merging.

Follows Carrasco and Oncina, "Learning stochastic regular grammars by means of a state merging method" (1994).
Each state counts the exact characters it emits, but all letters and digits share one transition. A fixed prefix
therefore stays literal, while the random part of a key does not split into one branch per example.
"""

import math
import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

ALPHABET = string.ascii_letters + string.digits + "+/_.=-"

_END_SYMBOL = len(ALPHABET)
_CHAR_CODES = {char: code for code, char in enumerate(ALPHABET)}
_CHAR_CLASSES = {char: "a" if char.isalnum() else char for char in ALPHABET}


class FormatAutomaton(NamedTuple):
    """Per-state transitions by character class, and log-probabilities of each character and the end symbol."""

    moves: list[dict[str, int]]
    log_probabilities: list[list[float]]
    # Length of the shortest training example.
    shortest: int

    def log_likelihood(self, candidate: str) -> float:
        """Return the log-probability of a string over ``ALPHABET``, or negative infinity if no path matches it."""
        state, log_prob = self.read(0, candidate)
        return log_prob if state is None else log_prob + self.log_end(state)

    def read(self, state: int, chars: str) -> tuple[int | None, float]:
        """Consume ``chars`` from ``state`` and return the resulting state (or None) and their log-probability."""
        log_prob = 0.0
        for char in chars:
            log_prob += self.log_probabilities[state][_CHAR_CODES[char]]
            state = self.moves[state].get(_CHAR_CLASSES[char])
            if state is None:
                return None, -math.inf
        return state, log_prob

    def log_end(self, state: int) -> float:
        """Return the log-probability that a string ends in ``state``."""
        return self.log_probabilities[state][_END_SYMBOL]


class _State:
    def __init__(self, depth: int) -> None:
        self.depth, self.visits = depth, 0
        self.counts = np.zeros(_END_SYMBOL + 1)
        self.moves: dict[str, _State] = {}


def infer_format(
    examples: Iterable[str], significance: float = 0.01
) -> FormatAutomaton:
    """Build a prefix tree of strings over ``ALPHABET`` and merge states with indistinguishable suffix distributions.

    The most visited frontier (blue) state is processed first. It is merged into the compatible finalised (red) state
    closest in depth, or promoted to red if there is none.
    """
    examples = list(examples)
    root = _build_prefix_tree(examples)
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    state_ids = {root: 0}
    while frontier := [
        (state, edge)
        for state in state_ids
        for edge, child in state.moves.items()
        if child not in state_ids
    ]:
        parent, edge = max(frontier, key=lambda pair: pair[0].moves[pair[1]].visits)
        state = parent.moves[edge]
        candidates = sorted(
            state_ids,
            key=lambda red_state, depth=state.depth: abs(red_state.depth - depth),
        )
        if merge_target := next(
            (
                red_state
                for red_state in candidates
                if _are_states_compatible(red_state, state, hoeffding_factor)
            ),
            None,
        ):
            parent.moves[edge] = merge_target
            _merge_states(merge_target, state)
        else:
            state_ids[state] = len(state_ids)
    counts = np.array([state.counts for state in state_ids])
    # Witten-Bell smoothing: the more distinct characters a state has seen, the more likely an unseen one is.
    counts += (counts > 0).mean(axis=1, keepdims=True)
    transitions = [
        {edge: state_ids[child] for edge, child in state.moves.items()}
        for state in state_ids
    ]
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).tolist()
    return FormatAutomaton(
        transitions, log_probabilities, min(map(len, examples), default=0)
    )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State(0)
    for example in examples:
        state = root
        for char in example:
            state.visits += 1
            state.counts[_CHAR_CODES[char]] += 1
            if _CHAR_CLASSES[char] not in state.moves:
                state.moves[_CHAR_CLASSES[char]] = _State(state.depth + 1)
            state = state.moves[_CHAR_CLASSES[char]]
        state.visits += 1
        state.counts[_END_SYMBOL] += 1
    return root


def _are_states_compatible(
    red_state: _State, blue_state: _State, hoeffding_factor: float
) -> bool:
    """Check whether all frequencies of the two states and their successors agree within the Hoeffding bound."""
    pairs = [(red_state, blue_state)]
    while pairs:
        target, source = pairs.pop()
        bound = hoeffding_factor * (target.visits**-0.5 + source.visits**-0.5)
        if (
            bound < 1
            and np.abs(
                target.counts / target.visits - source.counts / source.visits
            ).max()
            > bound
        ):
            return False
        pairs += [
            (target.moves[edge], child)
            for edge, child in source.moves.items()
            if edge in target.moves
        ]
    return True


def _merge_states(red_state: _State, blue_state: _State) -> None:
    """Add the counts in the subtree of ``blue_state`` to the states that the same strings reach from ``red_state``."""
    pairs = [(red_state, blue_state)]
    while pairs:
        target, source = pairs.pop()
        target.visits += source.visits
        target.counts += source.counts
        for edge, child in source.moves.items():
            if target.moves.setdefault(edge, child) is not child:
                pairs.append((target.moves[edge], child))
