"""A trie over a vocabulary's byte strings, with failure links."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

#: Symbols are bytes; this one, outside their range, marks the end of a word.
WORD_END = 256
#: Symbols take so many bits in the keys of ``step``.
SYMBOL_BITS = 9


class Trie:
    """States are numbered from the root, 0, in order of depth.

    ``step`` maps ``state << SYMBOL_BITS | symbol`` to the next state,
    ``failure`` gives the state of a state's longest proper suffix in the
    trie (-1 for the root), and ``item`` the entry that ends there, or -1.
    """

    def __init__(self, entries: Iterable[tuple[Sequence[int], int]]):
        self.step: dict[int, int] = {}
        self.depth, self.item = [0], [-1]
        level = [(0, symbols, item) for symbols, item in entries]
        at = 0
        while level:  # one symbol of every entry at a time, so that numbers follow depth
            below = []
            for state, symbols, item in level:
                if at == len(symbols):
                    self.item[state] = item
                    continue
                key = state << SYMBOL_BITS | symbols[at]
                new = self.step.setdefault(key, len(self.depth))
                if new == len(self.depth):
                    self.depth.append(at + 1)
                    self.item.append(-1)
                below.append((new, symbols, item))
            level, at = below, at + 1

        self.failure = [-1] * len(self.depth)
        for key, new in self.step.items():  # parents first, as they were added first
            state, symbol = key >> SYMBOL_BITS, key & (1 << SYMBOL_BITS) - 1
            self.failure[new] = self.next(self.failure[state], symbol)

    def next(self, state: int, symbol: int) -> int:
        """The state of the longest suffix that goes on with ``symbol``; -1 as
        the state before the root leads to the root."""
        while state >= 0:
            found = self.step.get(state << SYMBOL_BITS | symbol)
            if found is not None:
                return found
            state = self.failure[state]
        return 0
