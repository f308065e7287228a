"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1985).

Each state represents a set of word sequences that are suffixes of one another. Scanning a document yields, for each
word, the longest sequence ending at that word that occurs in any item, in amortised constant time.
"""

import sys
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple


class Matches(NamedTuple):
    """The length of a text's longest match with any item, plus the word spans and item ids of all matched windows."""

    longest: int
    spans: list[tuple[int, int]]
    item_ids: set[str]


class SuffixAutomaton:
    """Matches text against item windows: ``window`` consecutive words of an item, or the whole item if shorter."""

    def __init__(
        self, items: Sequence[tuple[str | None, list[bytes]]], window: int
    ) -> None:
        self.window = window
        self._moves: list[dict[bytes, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._mark_windows(items)

    def scan(self, words: list[bytes]) -> Matches:
        """Find all matching windows in ``words``. Spans are ordered by end position and may overlap."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        min_match_lengths = self._needed
        vocabulary = transitions[0]
        spans = []
        matched_states = set()
        state = match_length = longest = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = match_length = 0
                continue
            while word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state][word]
            match_length += 1
            if match_length > longest:
                longest = match_length
            if match_length >= min_match_lengths[state]:
                output_state = self._nearest_mark[state]
                while output_state:
                    if (
                        span_length := min(lengths[output_state], self.window)
                    ) <= match_length:
                        spans.append((end - span_length, end))
                        matched_states.add(output_state)
                    output_state = self._nearest_mark[links[output_state]]
        return Matches(
            longest,
            spans,
            set().union(*(self._items[output_state] for output_state in matched_states))
            - {None},
        )

    def _add_state(
        self, length: int, transitions: dict[bytes, int], suffix_link: int
    ) -> int:
        self._lengths.append(length)
        self._moves.append(transitions)
        self._links.append(suffix_link)
        return len(self._moves) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """Extend the sequence of state ``last`` with ``word`` and return the resulting state."""
        if word in self._moves[last]:
            return self._separate(last, word)
        state = self._add_state(self._lengths[last] + 1, {}, 0)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = state
            last = self._links[last]
        if last >= 0:
            self._links[state] = self._separate(last, word)
        return state

    def _separate(self, source: int, word: bytes) -> int:
        """Return the state whose longest sequence is that of ``source`` plus ``word``, cloning a state if needed."""
        target = self._moves[source][word]
        if self._lengths[target] == self._lengths[source] + 1:
            return target
        clone = self._add_state(
            self._lengths[source] + 1, dict(self._moves[target]), self._links[target]
        )
        self._links[target] = clone
        while source >= 0 and self._moves[source].get(word) == target:
            self._moves[source][word] = clone
            source = self._links[source]
        return clone

    def _mark_windows(self, items: Sequence[tuple[str | None, list[bytes]]]) -> None:
        """Record item ids on each window's output state, and find each state's nearest output state via suffix links."""
        links = self._links
        lengths = self._lengths
        window = self.window
        topological_order = sorted(range(1, len(links)), key=lengths.__getitem__)
        window_states = list(range(len(links)))
        for state in topological_order:
            if lengths[links[state]] >= window:
                window_states[state] = window_states[links[state]]

        self._items: dict[int, set[str | None]] = defaultdict(set)
        for item_id, words in items:
            state = 0
            for end, word in enumerate(words, 1):
                state = self._moves[state][word]
                if end >= min(window, len(words)):
                    self._items[window_states[state]].add(item_id)

        self._nearest_mark, self._needed = [0] * len(links), [sys.maxsize] * len(links)
        for state in topological_order:
            nearest_output = self._nearest_mark[links[state]]
            min_match_length = self._needed[links[state]]
            if state in self._items:
                nearest_output = state
                min_match_length = min(min_match_length, lengths[state], window)
            self._nearest_mark[state], self._needed[state] = (
                nearest_output,
                min_match_length,
            )
