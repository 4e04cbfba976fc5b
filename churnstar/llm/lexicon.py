"""A bounded memo of the distinct words a task has met."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

MOST_WORDS = 120_000


class Lexicon(dict):
    """Numbers words by first appearance and keeps integers computed for each.

    Texts repeat few distinct words, so work per word is done once for all its
    occurrences.  ``compute`` takes new words and returns their values, one flat
    array and a count per word.  The memo starts afresh once it holds
    ``MOST_WORDS`` words, which bounds a task's memory and changes no result.
    """

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        super().__init__()
        self._compute = compute
        self._clear()

    def _clear(self) -> None:
        self.clear()
        self._new: list[str] = []
        self.values = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.first = np.zeros(0, np.int64)

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self._new.append(word)
        return number

    def numbers(self, words: Iterable[str]) -> np.ndarray:
        """The number of each word; ``values``, ``counts`` and ``first`` then cover them."""
        if len(self) > MOST_WORDS:
            self._clear()
        found = np.fromiter(map(self.__getitem__, words), np.int64)
        if self._new:
            values, counts = self._compute(self._new)
            self._new = []
            self.values = np.concatenate([self.values, values])
            self.counts = np.concatenate([self.counts, counts])
            self.first = np.cumsum(self.counts) - self.counts
        return found
