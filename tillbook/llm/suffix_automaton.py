"""Suffix automata over sequences of non-negative integer word ids (Blumer et al., 1985).

Each state represents the substrings that share a set of end positions. ``lengths`` holds the length
of the longest one, and ``links`` holds the suffix link: the state of the longest suffix that also
ends at other positions.
"""

from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

import numpy as np

NO_STATE = -1


class SuffixAutomaton:
    """Suffix automaton built online, one word at a time. State 0 represents the empty string."""

    def __init__(self, words: Iterable[int] = ()):
        self.arcs: list[dict[int, int]] = [{}]
        self.links, self.lengths = [NO_STATE], [0]
        self.last = 0
        for word in words:
            self.append(word)

    def append(self, word: int) -> int:
        """Extend the automaton by one word and return the state that was split, or ``NO_STATE``.

        The shorter substrings of a split state move to a clone, which becomes its suffix link.
        """
        arcs = self.arcs
        links = self.links
        lengths = self.lengths
        state, new_state = self.last, len(links)
        self.last = new_state
        arcs.append({})
        links.append(0)
        lengths.append(lengths[state] + 1)
        while (target := arcs[state].setdefault(word, new_state)) == new_state:
            state = links[state]
            if state == NO_STATE:
                return NO_STATE
        if lengths[target] == lengths[state] + 1:
            links[new_state] = target
            return NO_STATE

        arcs.append(arcs[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = links[new_state] = clone = new_state + 1
        while state != NO_STATE and arcs[state][word] == target:
            arcs[state][word] = clone
            state = links[state]
        return target

    def frozen(self) -> "FrozenAutomaton":
        """Convert the automaton to flat arrays for serialization."""
        sources = np.repeat(np.arange(len(self.arcs)), list(map(len, self.arcs)))
        words, targets = (
            np.fromiter(
                chain.from_iterable(map(accessor, self.arcs)), np.int32, len(sources)
            )
            for accessor in (dict.keys, dict.values)
        )
        columns = (sources, words, targets, self.links, self.lengths)
        return FrozenAutomaton(*(np.asarray(values, np.int32) for values in columns))


class FrozenAutomaton(NamedTuple):
    """Read-only automaton. Arc ``i`` goes from ``sources[i]`` to ``targets[i]`` on ``words[i]``."""

    sources: np.ndarray
    words: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray

    def matching_statistics(self, words: np.ndarray) -> np.ndarray:
        """Return the length of the longest matching substring that ends at each word.

        Negative ids denote out-of-vocabulary words.
        """
        links = self.links.tolist()
        lengths = self.lengths.tolist()
        keys = self.words.astype(np.int64) * len(links) + self.sources
        get_next_state = dict(zip(keys.tolist(), self.targets.tolist())).get
        match_lengths, state, length = [], 0, 0
        for key in (words.astype(np.int64) * len(links)).tolist():
            while (target := get_next_state(key + state)) is None and state:
                state = links[state]
                length = lengths[state]
            if target is not None:
                state, length = target, length + 1
            match_lengths.append(length)
        return np.array(match_lengths, np.int32)
