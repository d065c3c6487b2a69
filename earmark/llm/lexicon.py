"""Fuzzy matching of words against a lexicon (based on Schulz and Mihov, 2002)."""

from collections.abc import Iterable
from dataclasses import dataclass, field

# A term ending in this wildcard is a stem and matches any suffix.
STEM_WILDCARD = "*"

Match = tuple[str, int]


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term. Short terms allow fewer edits to avoid false positives."""
    length = len(term.removesuffix(STEM_WILDCARD))
    return 0 if length < 5 else 1 if length < 9 else 2


@dataclass(eq=False, slots=True)
class _Node:
    """A trie node. ``budget`` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    budget: int = 0
    term: str | None = None
    # Wildcard node after a stem, which consumes the rest of the word at no edit cost.
    tail: "_Node | None" = None
    is_tail: bool = False


@dataclass(eq=False, slots=True)
class _State:
    """An automaton state: the trie nodes reachable from the input so far, each with its minimum edit distance."""

    edits: dict[_Node, int]
    match: Match | None
    moves: dict[str, "_State"] = field(default_factory=dict)


class LexiconAutomaton:
    """The intersection of a Levenshtein automaton with a lexicon trie.

    States are built lazily and cached. Once cached, matching costs one dictionary lookup per
    letter, and most words are rejected after three or four letters.
    """

    def __init__(self, terms: Iterable[str]):
        root = _Node()
        for term in terms:
            path = [root]
            for letter in term.removesuffix(STEM_WILDCARD):
                path.append(path[-1].children.setdefault(letter, _Node()))
            if term.endswith(STEM_WILDCARD):
                path[-1].tail = _Node(is_tail=True)
                path.append(path[-1].tail)
            path[-1].term = term
            for node in path:
                node.budget = max(node.budget, max_edit_distance(term))
        self._states: dict[frozenset, _State] = {}
        self._start = self._state([(root, 0)])

    def match(self, word: str) -> Match | None:
        """Return ``(term, edit_distance)`` for the closest term within its edit limit, or None if there is no match."""
        state = self._start
        for letter in word:
            state = state.moves.get(letter) or self._move(state, letter)
            if not state.edits:
                return None
        return state.match

    def _move(self, state: _State, letter: str) -> _State:
        frontier = []
        for node, edits in state.edits.items():
            frontier.append((node, edits if node.is_tail else edits + 1))
            frontier.extend(
                (child, edits + (label != letter))
                for label, child in node.children.items()
            )
        state.moves[letter] = self._state(frontier)
        return state.moves[letter]

    def _state(self, frontier: list[tuple[_Node, int]]) -> _State:
        """Get or create the state for the epsilon closure of ``frontier``, following deletions and stem wildcards."""
        min_edits: dict[_Node, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                frontier.extend((child, edits + 1) for child in node.children.values())
                if node.tail:
                    frontier.append((node.tail, edits))
        key = frozenset(min_edits.items())
        if key not in self._states:
            candidates = [
                (node.term, edits) for node, edits in min_edits.items() if node.term
            ]
            matches = [
                (term, edits)
                for term, edits in candidates
                if edits <= max_edit_distance(term)
            ]
            best_match = min(
                matches,
                key=lambda match: (match[1], -len(match[0]), match[0]),
                default=None,
            )
            self._states[key] = _State(min_edits, best_match)
        return self._states[key]
