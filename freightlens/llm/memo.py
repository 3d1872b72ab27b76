"""Solve each distinct word once per task, within bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain


class Memo:
    """Answers for words, kept until ``limit`` of them are held; then it starts afresh.

    Word frequencies are so uneven that the words seen since the last start
    cover nearly all of the next text.
    """

    def __init__(self, solve: Callable[[list[str]], Iterable], limit: int = 300_000):
        self.solve, self.limit, self.known = solve, limit, {}

    def of(self, texts: list[list[str]]) -> dict:
        """A mapping that holds the answer for every word of ``texts``."""
        words = set(chain.from_iterable(texts))
        missing = list(words.difference(self.known))
        if len(self.known) + len(missing) > self.limit:
            self.known, missing = {}, list(words)
        self.known.update(zip(missing, self.solve(missing)))
        return self.known
