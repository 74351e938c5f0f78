"""Find all runs (maximal repetitions) using a suffix automaton and a link-cut tree of its links.

Each state is coloured with the most recent end position of its substrings. Appending a word updates
that position for every state on one path to the root. Recolouring this path is the ``access``
operation of Sleator and Tarjan (1983): each preferred path has a single colour, and an access
visits an amortized logarithmic number of them. Where it enters a preferred path, the state's length
is that of the longest common suffix at the old and new end positions. If the positions are at most
that far apart, the sequence ends in a square (tandem repeat).
"""

from collections.abc import Iterable, Iterator

from tillbook.llm.suffix_automaton import NO_STATE, SuffixAutomaton


def find_maximal_runs(words: Iterable[int]) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of each maximal periodic substring.

    A substring is periodic if it spans at least two periods. Every square found in a run extends
    back to the run's start, so the last one determines its length. The square's root is always
    primitive; otherwise the suffix would have ended at a later position than its colour records.
    """
    automaton = SuffixAutomaton()
    tree = _SuffixLinkCutTree()
    run_ends = {}
    links = automaton.links
    lengths = automaton.lengths
    for end, word in enumerate(words, 1):
        split_state = automaton.append(word)
        tree.add_leaf(links[automaton.last])
        if split_state != NO_STATE:
            tree.add_above(split_state)
        for state, previous_end in tree.recolour(automaton.last, end):
            if end - previous_end <= lengths[state]:
                run_ends[previous_end - lengths[state], end - previous_end] = end
    return [
        (start, end - start, period)
        for (start, period), end in sorted(run_ends.items())
    ]


class _SuffixLinkCutTree:
    """Link-cut tree of suffix links. Nodes are numbered in insertion order, like automaton states.

    Each preferred path is a splay tree keyed by depth, with ``_upper`` and ``_lower`` as the left
    and right children. The splay root stores the path's colour and the path-parent pointer.
    """

    def __init__(self):
        self._parent = [NO_STATE]
        self._upper = [NO_STATE]
        self._lower = [NO_STATE]
        self._colour = [0]

    def add_leaf(self, parent: int, left_child: int = NO_STATE) -> None:
        self._parent.append(parent)
        self._upper.append(left_child)
        self._lower.append(NO_STATE)
        self._colour.append(0)

    def add_above(self, node: int) -> None:
        """Insert a new node of the same colour between ``node`` and its suffix link."""
        self._splay(node)
        new_node = len(self._parent)
        left_child = self._upper[node]
        self.add_leaf(node, left_child)
        self._upper[node] = new_node
        if left_child != NO_STATE:
            self._parent[left_child] = new_node

    def recolour(self, leaf: int, new_colour: int) -> Iterator[tuple[int, int]]:
        """Recolour the path from a new leaf to the root.

        Yields the entry node and previous colour of each preferred path visited.
        """
        parents = self._parent
        right = self._lower
        colours = self._colour
        child, node = leaf, parents[leaf]
        while node != NO_STATE:
            self._splay(node)
            if right[node] != NO_STATE:
                colours[right[node]] = colours[node]
            right[node] = child
            yield node, colours[node]
            child, node = node, parents[node]
        self._splay(leaf)
        colours[leaf] = new_colour

    def _splay(self, node: int) -> None:
        parents = self._parent
        left = self._upper
        right = self._lower
        while (parent := parents[node]) != NO_STATE and node in (
            left[parent],
            right[parent],
        ):
            grandparent = parents[parent]
            if grandparent != NO_STATE and parent in (
                left[grandparent],
                right[grandparent],
            ):
                is_zig_zig = (left[grandparent] == parent) == (left[parent] == node)
                self._rotate(parent if is_zig_zig else node)
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        parents = self._parent
        left = self._upper
        right = self._lower
        parent = parents[node]
        grandparent = parents[node] = parents[parent]
        if grandparent != NO_STATE:
            if left[grandparent] == parent:
                left[grandparent] = node
            elif right[grandparent] == parent:
                right[grandparent] = node
        same_side, opposite_side = (
            (left, right) if left[parent] == node else (right, left)
        )
        inner_child = same_side[parent] = opposite_side[node]
        if inner_child != NO_STATE:
            parents[inner_child] = parent
        opposite_side[node], parents[parent] = parent, node
        self._colour[node] = self._colour[parent]
