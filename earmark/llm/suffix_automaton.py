"""A generalised suffix automaton over words (Blumer et al., 1985 and 1987)."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from earmark.llm.cutting import Span, merge_spans

_ROOT_STATE = 0


class SuffixAutomaton:
    """Accepts every word n-gram of any item, using at most two states per input word.

    Each item is a ``(name, words, min_length)`` tuple. Only matches of at least ``min_length`` words are reported.
    """

    def __init__(self, items: Iterable[tuple[str | None, Sequence[bytes], int]]):
        items = [item for item in items if item[1]]
        self._next: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for _, words, _ in items:
            state = _ROOT_STATE
            for word in words:
                state = self._extend(state, word)

        # State -> window length -> item names. A window is an n-gram of exactly the item's minimum match length.
        self._windows: dict[int, dict[int, set[str | None]]] = defaultdict(dict)
        for item in items:
            self._mark_windows(*item)
        self._shortest = min((min_length for _, _, min_length in items), default=1)
        # For each state, the nearest state with windows along its suffix links, including the state itself.
        self._marked = [_ROOT_STATE] * len(self._next)
        for state in sorted(range(1, len(self._next)), key=self._longest.__getitem__):
            self._marked[state] = (
                state if state in self._windows else self._marked[self._link[state]]
            )

    def scan(self, words: Iterable[bytes]) -> tuple[list[Span], set[str | None]]:
        """Scan the words in one pass and return the merged match spans and the names of the matched items."""
        transitions = self._next
        suffix_links = self._link
        longest = self._longest
        shortest = self._shortest
        spans, matches = [], set()
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = longest[state]
            state = transitions[state].get(word, _ROOT_STATE)
            if state:
                match_length += 1
                if match_length >= shortest and (
                    windows := self._windows_ending(state, match_length)
                ):
                    matches.update(windows)
                    spans.append(
                        (end - max(min_length for _, min_length in windows), end)
                    )
        return merge_spans(spans), {
            name
            for state, min_length in matches
            for name in self._windows[state][min_length]
        }

    def _windows_ending(self, state: int, match_length: int) -> list[tuple[int, int]]:
        """Return the windows that are suffixes of the current longest match."""
        windows = []
        while state := self._marked[state]:
            windows.extend(
                (state, min_length)
                for min_length in self._windows[state]
                if min_length <= match_length
            )
            state = self._link[state]
        return windows

    def _mark_windows(
        self, name: str | None, words: Sequence[bytes], min_length: int
    ) -> None:
        state = _ROOT_STATE
        for end, word in enumerate(words, 1):
            state = self._next[state][word]
            while self._longest[self._link[state]] >= min_length:
                state = self._link[state]
            if end >= min_length:
                self._windows[state].setdefault(min_length, set()).add(name)

    def _extend(self, last_state: int, word: bytes) -> int:
        if word in self._next[last_state]:
            return self._exact_target(last_state, word)
        new_state = self._add_state({}, _ROOT_STATE, self._longest[last_state] + 1)
        while last_state >= 0 and word not in self._next[last_state]:
            self._next[last_state][word] = new_state
            last_state = self._link[last_state]
        if last_state >= 0:
            self._link[new_state] = self._exact_target(last_state, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self._next[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._next[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, longest: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(longest)
        return len(self._next) - 1
