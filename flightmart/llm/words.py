"""A bounded memory of what was worked out for a word, kept by each Python worker."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """``memo[word]`` is ``work(word)``, computed when first asked for.

    Text repeats its words, so most look-ups cost no work. The memo starts anew
    once it holds ``limit`` words, and never keeps words of over ``longest``
    characters, so its size has a bound.
    """

    def __init__(self, work: Callable, limit: int = 500_000, longest: int = 64):
        self.work, self.limit, self.longest = work, limit, longest

    def __missing__(self, word):
        result = self.work(word)
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[word] = result
        return result
