"""A table of distinct words inside a task, for tokenizers that never join text across a space.

Natural text repeats its words, so a task that keeps each distinct word's answer calls the tokenizer a
small part of the times that the text's length suggests. The table is emptied when it reaches its
limit, which bounds a worker's memory and changes no result.
"""

from __future__ import annotations

from collections.abc import Callable

from spinlog.session import ship_by_value


class WordTable:
    """Maps each distinct space-separated word to ``answer(words)``, asked once per word in batches."""

    def __init__(self, answer: Callable[[list[str]], list], limit: int = 1_000_000):
        self.answer, self.limit, self.known = answer, limit, {}

    def look_up(self, words: list[str]) -> list:
        """The answers of ``words`` in their order."""
        known = self.known
        misses = list(set(words).difference(known))
        if misses:
            if len(known) + len(misses) > self.limit:
                known.clear()
                misses = list(set(words))
            known.update(zip(misses, self.answer(misses), strict=True))
        return list(map(known.__getitem__, words))


ship_by_value(__name__)
